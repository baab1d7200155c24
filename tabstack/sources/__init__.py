"""Readers and writers for tables, CSV files and directories on any Hadoop file system."""
