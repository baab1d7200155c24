"""Building blocks for Structured Streaming jobs that can recover from interruption at any point."""
