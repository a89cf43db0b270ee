"""Named tables in the session catalog: declare, append, replace atomically, merge.

Tables are external Parquet tables at caller-chosen locations, so they are listable and
queryable by name and their files live on shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                 fmt: str = "parquet",
                 partition_by: list[str] | None = None) -> DataFrame:
    """Declare a typed table at ``location``; returns it (empty if the folder is new).

    An existing table of that name fails the call: it may be somebody else's.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({cols}) USING {fmt}{parts} "
              f"LOCATION '{location}'")
    return spark.table(name)


def new_name(label: str) -> str:
    """A table name that no other run uses."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def list_tables(spark: SparkSession) -> list[str]:
    """Names of the tables in the current database."""
    return [t.name for t in spark.catalog.listTables()]


def load_append(df: DataFrame, table: str) -> None:
    """Add ``df``'s rows to ``table``; existing files are left as they are."""
    df.write.insertInto(table, overwrite=False)


def load_overwrite(spark: SparkSession, df: DataFrame, table: str) -> str:
    """Replace ``table``'s rows so readers see either the old or the new content.

    The new rows are written to a fresh folder beside the current one, then the table is
    pointed at it in one catalog update.  The old folder is left for readers that are
    still scanning it.  Returns the new location.
    """
    current = _location(spark, table)
    new_location = f"{current.rstrip('/')}-v{uuid.uuid4().hex[:12]}"
    schema = spark.table(table).schema
    df.select(*[f.name for f in schema.fields]).write.parquet(new_location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_location}'")
    spark.catalog.refreshTable(table)
    return new_location


def _location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    for r in rows:
        if r.col_name == "Location":
            return r.data_type
    raise ValueError(f"table {table} has no location")
