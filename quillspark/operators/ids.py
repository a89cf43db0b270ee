"""Stable row identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits reserved for the row position inside one file (files below 2**40 rows).
_ROW_BITS = 40


def _same_form(path_col: str):
    """One spelling for a file URI: the planner lists ``file:///x`` where rows report
    ``file:/x``; slashes after the scheme are collapsed on both sides of the join."""
    return F.regexp_replace(F.col(path_col), "^([A-Za-z][A-Za-z0-9+.-]*):/+", "$1:/")


def with_file_row_ids(scan: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Add a unique 64-bit id to every row of a Parquet scan, repeats included.

    ``id = file_number << 40 | row_index`` where ``row_index`` is the row's position in its
    file and ``file_number`` the file's rank among the input files.  The id depends only on
    the files, not on partitioning or task order, so recomputation and self-joins see the
    same ids without materialising the table.  The file list is the one Spark already
    holds from planning the scan, joined like any other table.
    """
    files = sorted(scan.inputFiles())
    numbered = scan.sparkSession.createDataFrame(
        list(enumerate(files)), "_qs_file_no long, _qs_path string")
    numbered = numbered.select("_qs_file_no", _same_form("_qs_path").alias("_qs_file"))
    m = scan.select("*", _same_form("_metadata.file_path").alias("_qs_file"),
                    F.col("_metadata.row_index").alias("_qs_row"))
    ids = F.shiftleft(F.col("_qs_file_no"), _ROW_BITS) + F.col("_qs_row")
    return (m.join(numbered, "_qs_file")
            .withColumn(id_col, ids)
            .drop("_qs_file", "_qs_row", "_qs_file_no"))
