"""Size limits for a single task, broadcast or batch.

Limits never drop rows or change results, apart from rounding in sums: an operator that exceeds one
splits its work further. Each is a Spark setting, so it can be tuned per cluster or per session.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a broadcast lookup table; larger tables are joined with their hot keys salted.
BROADCAST_BYTES = Limit("spark.tabstack.broadcastBytes", 32 * 1024 * 1024)

# Number of buckets each scan uses to narrow the search range for an exact quantile.
BUCKETS_PER_SCAN = Limit("spark.tabstack.bucketsPerScan", 4096)

# Maximum number of aggregated feature patterns that one task trains on.
PATTERNS_PER_TASK = Limit("spark.tabstack.patternsPerTask", 32_768)

# Approximate limit on feature value buckets per training pass; any excess may need extra passes.
BUCKETS_PER_PASS = Limit("spark.tabstack.bucketsPerPass", 131_072)

# Maximum number of files per micro-batch; a larger backlog is processed over several batches.
FILES_PER_BATCH = Limit("spark.tabstack.filesPerBatch", 1000)
