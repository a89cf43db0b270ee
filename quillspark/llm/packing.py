"""Pack token sequences of equal length: put all documents in a row and cut.

Every document becomes token ids and an end id.  Each Spark task adds up the tokens it writes, so
a document's place within its task is known at once; adding up the tasks' totals then gives every
document its place in the whole row.  The row is cut every ``length`` tokens, and each piece of a
document is one record that says where it lies.  What is left at the end is cut into powers of two, so
no sequence needs padding.

Null texts count as empty and are one end id.  Repeated rows are documents like others.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.tokens import encoder
from quillspark.llm.words import slices
from quillspark.session import read_table
from quillspark.storage import stored

LENGTH, END = 1024, 0
TEXT_BYTES = 2 << 20


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def with_places(docs: DataFrame, path: str) -> DataFrame:
    """(task, doc_id, before, ids): the ids of each document, its end id included, as little-endian
    unsigned 32-bit integers, and the number of tokens that the same task wrote before them."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at, part in slices(batch.column("text"), TEXT_BYTES):
                ids, limits = encoder(path).encode([text or "" for text in part.to_pylist()])
                raw = np.insert(ids, limits[1:], END).astype("<u4", copy=False).view(np.uint8)
                limits = limits + np.arange(len(limits))
                rows = pa.Array.from_buffers(pa.large_binary(), len(part), [
                    None, pa.py_buffer(4 * limits), pa.py_buffer(raw)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), task)), batch.column("doc_id").slice(at, len(part)),
                     pa.array(total + limits[:-1]), rows], ["task", "doc_id", "before", "ids"])
                total += int(limits[-1])

    return docs.select("doc_id", "text").mapInArrow(encode, "task long, doc_id long, before long, ids binary")


def pack(docs: DataFrame, path: str, length: int = LENGTH) -> DataFrame:
    """Cut ``docs`` (doc_id, text) into sequences of ``length`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (tokens of the document before it),
    ``ids`` (binary), ``doc_tokens``, ``sequence_id`` and ``offset`` (tokens of the sequence before it).
    """
    placed = stored(with_places(docs, path), "tokens")
    size = (F.length("ids") / 4).cast("long")
    # One row for each task that wrote the table.
    totals = placed.groupBy("task").agg(F.max(F.col("before") + size).alias("n")).toArrow().sort_by("task")
    n = totals["n"].to_numpy()
    total = int(n.sum())
    first = docs.sparkSession.createDataFrame(
        pa.table({"task": totals["task"], "first": pa.array(np.cumsum(n) - n, pa.int64())}))

    whole = total // length
    rest, cuts = total % length, []
    for power in reversed(range(length.bit_length())):
        if rest >> power & 1:
            cuts.append((cuts[-1] if cuts else whole * length) + (1 << power))
    tail = F.array(*[F.lit(c).cast("long") for c in cuts]) if cuts else F.array().cast("array<long>")

    begin, end = F.col("begin"), F.col("begin") + F.col("doc_tokens")
    edges = F.concat(F.transform(F.sequence(F.floor(begin / length), F.least(F.floor(end / length), F.lit(whole))),
                                 lambda k: k * length), tail)
    inner = F.filter(edges, lambda c: (c > begin) & (c < end))

    def piece(a, z):
        passed = F.filter(tail, lambda c: c <= a)
        in_tail = F.coalesce(F.array_max(passed), F.lit(whole * length))
        return F.struct(
            (a - begin).alias("start"),
            F.substring("ids", (4 * (a - begin) + 1).cast("int"), (4 * (z - a)).cast("int")).alias("ids"),
            (F.least(F.floor(a / length), F.lit(whole)) + F.size(passed)).cast("long").alias("sequence_id"),
            F.when(a < whole * length, a % length).otherwise(a - in_tail).alias("offset"))

    joined = placed.join(first, "task").select(
        "doc_id", "ids", (F.col("first") + F.col("before")).alias("begin"), size.alias("doc_tokens"))
    cut = joined.select("doc_id", "doc_tokens", F.explode(F.zip_with(
        F.concat(F.array(begin), inner), F.concat(inner, F.array(end)), piece)).alias("p"))
    return cut.select("doc_id", "p.start", "p.ids", "doc_tokens", "p.sequence_id", "p.offset")


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``ids`` (binary), and the documents in them in
    their order, as an array of (doc_id, offset)."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", joined.alias("ids"),
        F.transform("parts", lambda p: F.struct(p["doc_id"].alias("doc_id"), p["offset"].alias("offset"))).alias("documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1,024 tokens."""
    pieces = pack(read_table(spark, data_dir, "documents"), vocabulary_path())
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
