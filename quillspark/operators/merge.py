"""Keyed upserts into a Parquet table, rewriting only the buckets a batch touches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillspark.operators.versions import latest_per_key
from quillspark.session import remove
from quillspark.sources.catalog import create_table


#: Rows in one bucket of a table with buckets by size.
BUCKET_ROWS = 250_000


def buckets_for(rows: int, least: int = 64) -> int:
    """Buckets for a table that will hold ``rows`` rows: a merge task reads and writes one whole
    bucket, so a larger table needs more of them, not larger ones."""
    return max(least, -(-rows // BUCKET_ROWS))


class BucketedMergeTable:
    """A table keyed by ``key`` (one or more columns) holding the latest ``version`` per key.

    Rows are partitioned by a hash of the key.  A merge reads only the partitions its batch
    touches, writes their new content to a new folder and then points the partitions there,
    one catalog update each.  Nothing is lost if it stops half-way: every partition has its old
    or its new content, and merging the batch again gives the same table, as newer versions
    replace older ones and older or repeated ones change nothing.

    Folders that a merge replaces stay for queries that still read them, until the next merge.
    """

    def __init__(self, spark: SparkSession, name: str, location: str, key,
                 version: str, buckets: int):
        self.spark, self.name, self.location = spark, name, location
        self.keys = [key] if isinstance(key, str) else list(key)
        self.version, self.buckets = version, buckets
        self._written: dict[int, str] = {}  # by this object
        self._replaced: list[str] = []

    @classmethod
    def create(cls, spark: SparkSession, name: str, schema: T.StructType, location: str,
               key, version: str, buckets: int = 64) -> "BucketedMergeTable":
        full = T.StructType(list(schema.fields) + [T.StructField("bucket", T.IntegerType())])
        create_table(spark, name, full, location, partition_by=["bucket"])
        return cls(spark, name, location, key, version, buckets)

    def _bucket(self):
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def merge(self, batch: DataFrame) -> None:
        cols = [c for c in self.spark.table(self.name).columns if c != "bucket"]
        # The version window is cut to one row per key inside each task before its shuffle, so
        # a key re-delivered many times stays cheap.
        fresh = latest_per_key(batch.select(*cols).withColumn("bucket", self._bucket()),
                               ["bucket", *self.keys], self.version).persist()
        touched = sorted(r.bucket for r in fresh.select("bucket").distinct().collect())
        current = self.spark.table(self.name).where(F.col("bucket").isin(touched))
        # Each bucket is written by a task of its own, as one file.
        routed = current.unionByName(fresh).repartitionById(self.buckets, F.col("bucket"))
        folder = f"{self.location.rstrip('/')}/merge-{uuid.uuid4().hex[:12]}"
        latest_per_key(routed, ["bucket", *self.keys], self.version).write.partitionBy("bucket").parquet(folder)
        fresh.unpersist()
        for path in self._replaced:
            remove(self.spark, path)
        self._replaced = [self._written[b] for b in touched if b in self._written]
        for b in touched:
            self._written[b] = f"{folder}/bucket={b}"
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION (bucket={b}) "
                           f"LOCATION '{self._written[b]}'")
            self.spark.sql(f"ALTER TABLE {self.name} PARTITION (bucket={b}) SET LOCATION '{self._written[b]}'")
        self.spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name).drop("bucket")
