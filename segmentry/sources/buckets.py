"""Hash bucketing, which lets a small batch scan only the relevant buckets of a large table."""

from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from segmentry.sources.files import HadoopFileSystem

MIN_BUCKETS, MAX_BUCKETS = 8, 1024
SOURCE_BYTES_PER_BUCKET = 1024**3


class Buckets(NamedTuple):
    """A table's bucket count, which affects its physical layout but not its contents."""

    number: int

    @classmethod
    def of_table(cls, spark: SparkSession, folder: str, source_path: str) -> "Buckets":
        """Read the bucket count from ``folder/_buckets``; it is fixed for the table's lifetime.

        If the file is missing or empty, initialize it based on the data size at ``source_path``.
        """
        fs = HadoopFileSystem(spark)
        path = f"{folder}/_buckets"
        if not fs.size(path):
            n_buckets = fs.size(source_path) // SOURCE_BYTES_PER_BUCKET
            fs.write_text(path, str(min(max(n_buckets, MIN_BUCKETS), MAX_BUCKETS)))
        return cls(int(fs.read_text(path)))

    def of(self, key_col: str) -> Column:
        """Return a column that assigns each row to a bucket by hashing ``key_col``."""
        return (
            F.pmod(F.xxhash64(key_col), F.lit(self.number)).cast("int").alias("bucket")
        )
