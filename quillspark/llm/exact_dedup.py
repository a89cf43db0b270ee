"""Exact duplicates by deterministic block naming.

A text without white space is cut into blocks of a fixed size.  Equal blocks get one integer
name by sorting; then neighbouring names are paired and the pairs named in turn, until each
document has a single name.  Names are positions of first occurrences, never hashes, so
documents share a name exactly if their texts are equal.

Each task first names the blocks it meets itself, so that a text which fills a third of the
table reaches the sort once for each task, not once for each copy.

Null texts count as empty, empty texts are equal to each other, and repeated rows are copies
like any others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.storage import stored
from quillspark.llm.words import SPACE, slices, utf8
from quillspark.session import read_table

BLOCK_BYTES = 8192
# Bytes of blocks that a task remembers to name them itself.
REMEMBERED_BYTES = 32 << 20
TEXT_BYTES = 4 << 20

_CUT = ("row long, n_chars long, text_sha256 string, names array<long>, "
        "new_names array<long>, new_blocks array<binary>")


def _cut_blocks(block_bytes: int):
    """Task-side step: one row per document with the task's own names of its blocks, and the
    content of those blocks that it hadn't met before."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        known: dict[bytes, int] = {}
        size = 0
        for batch in batches:
            for at, texts in slices(batch.column("text"), TEXT_BYTES):
                data, limits = utf8(texts)
                letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                solid = ~SPACE[data]
                ends = np.concatenate([[0], np.cumsum(solid)])[limits]
                solid = data[solid].tobytes()
                rows, digests, names, new_names, new_blocks = [], [], [], [], []
                for begin, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
                    rows.append(number)
                    digests.append(hashlib.sha256(solid[begin:end]).hexdigest())
                    own, added, contents = [], [], []
                    for k in range(begin, max(end, begin + 1), block_bytes):
                        block = solid[k:min(end, k + block_bytes)]
                        name = known.get(block)
                        if name is None:
                            if size > REMEMBERED_BYTES:
                                known, size = {}, 0
                            name = known[block] = number
                            size += len(block) + 100
                            added.append(name)
                            contents.append(block)
                        own.append(name)
                        number += 1
                    names.append(own)
                    new_names.append(added)
                    new_blocks.append(contents)
                out = {"row": rows, "n_chars": np.diff(letters[limits]), "text_sha256": digests,
                       "names": pa.array(names, pa.list_(pa.int64())),
                       "new_names": pa.array(new_names, pa.list_(pa.int64())),
                       "new_blocks": pa.array(new_blocks, pa.list_(pa.binary()))}
                carried = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [c for n, c in zip(carried.schema.names, carried.columns) if n != "text"]
                    + [pa.array(v) if not isinstance(v, pa.Array) else v for v in out.values()],
                    names=[n for n in carried.schema.names if n != "text"] + list(out))
    return cut


def _name_documents(cut: DataFrame) -> DataFrame:
    """(row, blocks, name): equal (blocks, name) means equal text."""
    blocks = cut.select(F.explode(F.arrays_zip("new_names", "new_blocks")).alias("b")).select(
        F.col("b.new_names").alias("task_name"), F.col("b.new_blocks").alias("block"))
    same = Window.partitionBy("block")
    renamed = stored(blocks.select("task_name", F.min("task_name").over(same).alias("name"))
                     .where("task_name != name"), "block-names")
    level = (cut.select("row", F.size("names").alias("blocks"), F.posexplode("names").alias("at", "task_name"))
             .join(renamed, "task_name", "left")
             .select("row", "blocks", "at", (F.col("row") + F.col("at")).alias("place"),
                     F.coalesce("name", "task_name").alias("name")))
    level = stored(level, "names")
    finished = level.where("blocks = 1").select("row", "blocks", "name")
    width = 1
    most = level.agg(F.max("blocks")).first()[0] or 1
    while width < most:
        # Neighbours become pairs; the last one of an odd row stands alone.
        pairs = stored(
            level.where(F.col("blocks") > width).groupBy("row", "blocks", F.floor(F.col("at") / 2).alias("at"))
            .agg(F.min("place").alias("place"),
                 F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
                 F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right")),
            "pairs")
        shared = stored(pairs.groupBy("left", "right")
                        .agg(F.min("place").alias("name"), F.count("*").alias("n"))
                        .where("n > 1").drop("n"), "pair-names")
        level = stored(pairs.join(shared, ["left", "right"], "left")
                       .select("row", "blocks", "at", "place", F.coalesce("name", "place").alias("name")),
                       "names")
        width *= 2
        finished = finished.unionByName(
            level.where((F.col("blocks") <= width) & (F.col("blocks") > width // 2))
            .select("row", "blocks", "name"))
    return finished


def copies(docs: DataFrame, carry: str | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find documents whose texts are equal but for white space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the doc_id of the copy that stays:
    the one with the most characters, then the smallest doc_id, then the first row),
    ``group_size``, ``kept``, ``text_sha256`` of the text without white space, and ``carried``:
    the value of the column that ``carry`` names, to find the row again.
    """
    carried = F.col(carry) if carry else F.lit(None).cast("long")
    texts = docs.select("doc_id", carried.alias("carried"), "text")
    schema = f"doc_id long, carried {texts.schema['carried'].dataType.simpleString()}, {_CUT}"
    cut = stored(texts.mapInArrow(_cut_blocks(block_bytes), schema), "blocks")
    named = stored(cut.drop("names", "new_names", "new_blocks").join(_name_documents(cut), "row"), "named")
    order = F.struct("n_chars", (-F.col("doc_id")).alias("id"), (-F.col("row")).alias("row"))
    groups = stored(named.groupBy("blocks", "name").agg(F.count("*").alias("size"), F.max(order).alias("best"))
                    .where("size > 1"), "groups")
    alone = F.col("size").isNull()
    return named.join(groups, ["blocks", "name"], "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(-F.col("best.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("best.row") == -F.col("row"))).alias("kept"), "text_sha256", "carried")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stands for it."""
    return copies(read_table(spark, data_dir, "documents")).drop("carried")
