"""Size thresholds for choosing query plans. They are read from the Spark configuration and do not affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum rows per bucket when splitting a group that is too large for one task.
BUCKET_ROWS = Limit("spark.realmlake.bandRows", 100_000)
# Maximum total size in bytes of the source files of a broadcast lookup table.
BROADCAST_BYTES = Limit("spark.realmlake.broadcastBytes", 16 * 1024 * 1024)
# Maximum rows in a lookup table that is inlined rather than joined.
MAX_INLINE_ROWS = Limit("spark.realmlake.inlineRows", 256)
# Maximum rows in an inlined table of boolean flags, where lookups take constant time.
MAX_FLAG_ROWS = Limit("spark.realmlake.flagRows", 10_000)
# Maximum rows in a rule table that is compiled into a query plan.
MAX_RULE_ROWS = Limit("spark.realmlake.ruleRows", 100_000)
# Threshold, in matching rows per key, for salting a many-to-many join.
HOT_KEY_ROWS = Limit("spark.realmlake.crowdRows", 500)
