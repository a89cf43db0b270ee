"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame

from quillspark.session import new_work_dir

_written: list[tuple[DataFrame, str]] = []


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    Later steps then start from files: a lost executor never makes them recompute (and
    possibly renumber) rows, and joins see plain scans whose skew Spark can split.  The
    folder is new for each call and is removed when the Python process ends.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    _written.append((df, path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


@atexit.register
def _remove_written() -> None:
    for df, path in _written:
        context = df.sparkSession.sparkContext
        if context._jsc is not None and not context._jsc.sc().isStopped():
            target = context._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)
