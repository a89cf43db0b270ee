"""From raw documents to tokens: five stages, each of which works on what the last one kept.

    python corpus_pipeline.py <data_dir> <out_dir>

``data_dir`` holds ``documents.parquet`` (doc_id, text and any other columns),
``labels.parquet`` (doc_id, toxic) and ``benchmark.parquet`` (item_id, text).  Every stage is
written as Parquet and read again, so a lost executor costs its own tasks only.  All stages but
the last return the columns they were given, and null or repeated rows are documents like others.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm import bpe, decontamination, exact_dedup, near_dedup, toxicity
from quillspark.storage import stored
from quillspark.operators.ids import with_file_row_ids
from quillspark.session import default_session, read_table

ROW = "_corpus_row"


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a toxic sentence, as learned from all labels."""
    model = toxicity.learn(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model)["score"] < toxicity.THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose texts differ in white space alone."""
    rows = with_file_row_ids(docs, ROW)
    gone = exact_dedup.copies(rows, carry=ROW).where("NOT kept").select(F.col("carried").alias(ROW))
    return rows.join(gone, ROW, "left_anti").drop(ROW)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, similarity 0.8."""
    rows = with_file_row_ids(docs, ROW)
    gone = near_dedup.near_duplicates(rows, doc_id=ROW).where("NOT kept").select(F.col("doc_id").alias(ROW))
    return rows.join(gone, ROW, "left_anti").drop(ROW)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.leaks(F.col("text"), docs, read_table(spark, data_dir, "benchmark"))
    return docs.where(F.size(found) == 0)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, and the text they decode to."""
    return bpe.with_tokens(docs, bpe.vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("bpe", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs


if __name__ == "__main__":
    run(default_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
