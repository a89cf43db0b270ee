"""Near duplicates by a multi-index Hamming join of MinHash signatures.

Each text becomes its set of word shingles, and the set a signature of 50 symbols of 16 bits (from 50
MinHash values).  Two texts of similarity s differ in about 50 * (1 - s) symbols.  The signature is cut
into 10 chunks; if two signatures differ in at most 19 symbols, some chunk differs in at most one.  So
each chunk is indexed 5 times, each time leaving one symbol out, and every pair within the distance
shares a key.  Most pairs beyond it do too: at a similarity of 0.8, all but one or two in a million.
Shingle sets then confirm links.

Keys shared by thousands of copies never become all pairs.  Texts with equal sets are one node.
Within a key each node is first compared with the lowest one only, which connects nearly all of them.
The others are then compared with the nodes that they aren't connected with, closest first, where the
rows of a key are: each names one link to every component that it belongs with, and nothing else.

Null and empty texts have no shingles and link with nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.components import components
from quillspark.storage import stored
from quillspark.llm.words import mix, slices, words
from quillspark.session import read_table

CHUNKS, IN_CHUNK = 10, 5
SYMBOLS = CHUNKS * IN_CHUNK
# A longer signature, whose other symbols have 8 bits, tells before sets are fetched whether two texts
# can be similar enough: if the symbols that differ are within so many standard deviations.
WIDE, DEVIATIONS = 256, 5
# Rows of one key that are compared with each other in one task: those that search, and all others.
SEARCHERS, OTHERS = 512, 4096
TEXT_BYTES = 2 << 20

_random = np.random.default_rng(11)
_FLIP = _random.integers(0, 1 << 32, WIDE, np.uint32)
_FACTOR = _random.integers(0, 1 << 31, WIDE, np.uint32) * np.uint32(2) + np.uint32(1)
_PLACE = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, repeats included, and where each text's begin.  A
    shorter text is one run of all its words."""
    w = words(texts)
    counts = np.diff(w.bounds)
    runs = np.maximum(counts - size + 1, np.minimum(counts, 1))
    limits = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(limits[-1]) + np.repeat(w.bounds[:-1] - limits[:-1], runs)
    end = np.repeat(w.bounds[1:], runs)
    hashes = np.append(w.hashes, np.zeros(size, np.uint64))
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        total += np.where(first + k < end, hashes[np.minimum(first + k, len(hashes) - 1)] * _PLACE[k], 0).astype(np.uint64)
    return mix(total), limits


def distinct(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return ordered[np.diff(ordered, prepend=ordered[:1] - np.uint64(1)) != 0]


def signatures(hashes: np.ndarray, limits: np.ndarray, symbols: int) -> list[bytes | None]:
    """MinHash symbols of each text's shingles, the first ``SYMBOLS`` with 16 bits, others with 8; None
    where it has none."""
    filled = np.flatnonzero(np.diff(limits))
    out: list[bytes | None] = [None] * (len(limits) - 1)
    if len(filled):
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        lowest = np.stack([np.minimum.reduceat((short ^ flip) * factor, limits[filled])
                           for flip, factor in zip(_FLIP[:symbols], _FACTOR[:symbols])], axis=1)
        spread = lowest * np.uint32(0x9E3779B1)
        rows = np.concatenate([(spread[:, :SYMBOLS] >> np.uint32(16)).astype("<u2").view(np.uint8),
                               (spread[:, SYMBOLS:] >> np.uint32(24)).astype(np.uint8)], axis=1)
        for k, row in zip(filled.tolist(), rows):
            out[k] = row.tobytes()
    return out


def _sketch(text: Column, size: int) -> Column:
    """Number of distinct shingles, a digest of their set, and the signature."""
    @F.arrow_udf("n long, digest binary, signature binary")
    def sketch(texts: pa.Array) -> pa.Array:
        counts, digests, marks = [], [], []
        for _, part in slices(texts, TEXT_BYTES):
            hashes, limits = shingles(part, size)
            marks += signatures(hashes, limits, SYMBOLS)
            for a, z in zip(limits[:-1].tolist(), limits[1:].tolist()):
                own = distinct(hashes[a:z]) if z > a else hashes[:0]
                counts.append(len(own))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(marks, pa.binary())],
            ["n", "digest", "signature"])

    return sketch(text)


def _set(text: Column, size: int) -> Column:
    """The sorted distinct shingles (unsigned 64-bit) and the long signature."""
    @F.arrow_udf("members binary, wide binary")
    def collect(texts: pa.Array) -> pa.Array:
        members, marks = [], []
        for _, part in slices(texts, TEXT_BYTES):
            hashes, limits = shingles(part, size)
            marks += signatures(hashes, limits, WIDE)
            members += [distinct(hashes[a:z]).tobytes() for a, z in zip(limits[:-1].tolist(), limits[1:].tolist())]
        return pa.StructArray.from_arrays(
            [pa.array(members, pa.binary()), pa.array(marks, pa.binary())], ["members", "wide"])

    return collect(text)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One key for each symbol of each signature: the other symbols of its chunk, and its place."""
    for batch in batches:
        for at in range(0, len(batch), 4096):
            part = batch.slice(at, 4096)
            raw = b"".join(part.column("signature").to_pylist())
            chunks = np.frombuffer(raw, "<u2").reshape(-1, CHUNKS, IN_CHUNK).astype(np.uint64)
            out = np.empty(chunks.shape, np.uint64)
            for k in range(IN_CHUNK):
                rest = np.zeros(chunks.shape[:2], np.uint64)
                for other in range(IN_CHUNK):
                    if other != k:
                        rest = rest << np.uint64(16) | chunks[:, :, other]
                out[:, :, k] = mix(rest) + mix(np.arange(CHUNKS, dtype=np.uint64) * np.uint64(IN_CHUNK) + np.uint64(k + 1))
            node = part.column("node").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(out.ravel().view(np.int64)),
                                              pa.array(np.repeat(node, SYMBOLS))], ["key", "node"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose shingle sets are similar enough."""
    @F.arrow_udf("long")
    def common(left: pa.Array, right: pa.Array) -> pa.Array:
        out, last, own = [], None, None
        for x, y in zip(left, right):
            x, y = x.as_buffer(), y.as_buffer()
            if last is None or not x.equals(last):
                last, own = x, np.frombuffer(x, np.uint64)
            other = np.frombuffer(y, np.uint64)
            at = np.minimum(np.searchsorted(own, other), len(own) - 1)
            out.append(int((own[at] == other).sum()))
        return pa.array(out, pa.int64())

    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("members").alias(f"set_{name}"))

    both = pairs.join(side("a"), "a").join(side("b"), "b").where(
        (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")))
    return both.withColumn("common", common("set_a", "set_b")).where(
        F.col("common") * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _links(most: int, percent: int):
    """Task-side step over rows sorted by cell (key, block, part), those that search first.  Each of them
    is linked once with every other component in which its cell has a node that is similar enough.  Sets
    are compared if the long signatures differ in at most ``most`` symbols."""
    def partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
            cell = _cells(rest)
            whole = int(np.searchsorted(cell, cell[-1]))  # the last cell may go on
            if whole:
                yield _compare(rest.slice(0, whole), cell[:whole], most, percent)
                rest = rest.slice(whole)
        if rest is not None and len(rest):
            yield _compare(rest, _cells(rest), most, percent)
    return partners


def _cells(table: pa.Table) -> np.ndarray:
    columns = np.stack([table[c].to_numpy() for c in ("key", "block", "part")])
    return np.cumsum(np.append(False, (columns[:, 1:] != columns[:, :-1]).any(axis=0)))


def _compare(table: pa.Table, cell: np.ndarray, most: int, percent: int) -> pa.RecordBatch:
    key, node, component = (table[c].to_numpy() for c in ("key", "node", "component"))
    other, outer = (table[c].to_numpy(zero_copy_only=False) for c in ("other", "outer"))
    raw = np.frombuffer(b"".join(table["wide"].to_pylist()), np.uint8).reshape(len(table), -1)
    short, long = np.ascontiguousarray(raw[:, :2 * SYMBOLS]).view("<u2"), raw[:, 2 * SYMBOLS:]
    # Where the other rows of each cell begin and end.
    ends = np.searchsorted(cell, cell, "right")
    # A key in one cell has each row once, and its outer ones search.
    searching = np.flatnonzero(np.where(other[np.searchsorted(cell, cell)], outer, ~other))
    begins = np.searchsorted(2 * cell + other, 2 * cell[searching] + 1)
    sizes = ends[searching] - begins
    limits = np.concatenate([[0], np.cumsum(sizes)])
    found = [np.zeros((3, 0), np.int64)]
    for k in range(0, int(limits[-1]), 1 << 15):
        pair = np.arange(k, min(k + (1 << 15), int(limits[-1])))
        who = np.searchsorted(limits, pair, "right") - 1
        i, j = searching[who], begins[who] + pair - limits[who]
        # Two searching nodes meet twice.
        use = (component[i] != component[j]) & (~outer[j] | (node[j] < node[i]))
        i, j = i[use], j[use]
        differ = short[i] != short[j]
        chunks = differ.reshape(-1, CHUNKS, IN_CHUNK)
        chunk = (chunks.sum(axis=2) <= 1).argmax(axis=1)
        # A pair counts under the first key that it shares.
        left_out = chunks[np.arange(len(i)), chunk].argmax(axis=1)
        distance = differ.sum(axis=1) + (long[i] != long[j]).sum(axis=1)
        use = (distance <= most) & (_key_at(short[i], chunk, left_out) == key[i].view(np.uint64))
        found.append(np.stack([i[use], j[use], distance[use]]))
    i, j, distance = np.concatenate(found, axis=1)
    order = np.lexsort((distance, i))
    links, last, own, done = [], -1, None, set()
    sets = table["members"]
    for x, y in zip(i[order].tolist(), j[order].tolist()):
        if x != last:
            last, own, done = x, np.frombuffer(sets[x].as_buffer(), np.uint64), set()
        if component[y] not in done and _similar(own, np.frombuffer(sets[y].as_buffer(), np.uint64), percent):
            done.add(component[y])
            links.append((node[x], node[y]))
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets are similar enough."""
    if 100 * min(len(one), len(other)) < percent * max(len(one), len(other)):
        return False
    at = np.minimum(np.searchsorted(one, other), len(one) - 1)
    return int((one[at] == other).sum()) * (100 + percent) >= percent * (len(one) + len(other))


def _key_at(short: np.ndarray, chunk: np.ndarray, left_out: np.ndarray) -> np.ndarray:
    """The key of one chunk and left-out symbol of each signature, as :func:`_keys` makes it."""
    own = short.reshape(-1, CHUNKS, IN_CHUNK)[np.arange(len(short)), chunk].astype(np.uint64)
    rest = np.zeros(len(short), np.uint64)
    for other in range(IN_CHUNK):
        rest = np.where(left_out == other, rest, rest << np.uint64(16) | own[:, other])
    return mix(rest) + mix((chunk * IN_CHUNK + left_out + 1).astype(np.uint64))


def _search(members: DataFrame, linked: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): links of every node that isn't connected with the lowest one under a key with nodes from other
    components under that key."""
    own, lowest = linked.toDF("node", "c"), linked.toDF("hub", "h")
    placed = stored(members.join(own, "node", "left").join(lowest, "hub", "left").select(
        "key", "node", F.coalesce("c", "node").alias("component"),
        (F.coalesce("c", "node") != F.coalesce("h", "hub")).alias("outer")), "members")
    split = stored(placed.groupBy("key").agg(F.count("*").alias("n"), F.count_if("outer").alias("r")).where("r > 0").select(
        "key", F.ceil(F.col("r") / SEARCHERS).cast("int").alias("blocks"), F.ceil(F.col("n") / OTHERS).cast("int").alias("parts")),
        "keys")
    rows = placed.join(split, "key").join(sets.select("node", "wide", "members"), "node")

    def dealt(of: DataFrame, own: str, all_: str, other: bool) -> DataFrame:
        """Each row goes to one block or part of its own side, and to all of the other side."""
        mine = F.pmod(F.xxhash64("node"), F.col(f"{own}s")).cast("int").alias(own)
        return of.select("key", mine, F.explode(F.sequence(F.lit(0), F.col(f"{all_}s") - 1)).alias(all_),
                         F.lit(other).alias("other"), "node", "component", "outer", "wide", "members")

    cells = dealt(rows.where("outer AND blocks * parts > 1"), "block", "part", False).unionByName(dealt(rows, "part", "block", True))
    share = 1 - percent / 100
    most = int(WIDE * share + DEVIATIONS * (WIDE * share * (1 - share)) ** 0.5)
    return (cells.repartition("key", "block", "part").sortWithinPartitions("key", "block", "part", "other")
            .mapInArrow(_links(most, percent), "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100, directly or through others.

    Returns one row per input row: ``doc_id`` (the long column named by the argument),
    ``n_shingles``, ``component_id`` (the smallest doc_id that can be reached) and ``kept``
    (that is the document itself).  A null doc_id links with nothing and is kept; rows that
    repeat a doc_id count as one document.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), "text")
    sketches = stored(texts.withColumn("s", _sketch(F.col("text"), size)).select("doc_id", "s.*"), "sketches")
    nodes = stored(sketches.where("n > 0 AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("signature").alias("signature")), "nodes")
    keys = nodes.select("node", "signature").mapInArrow(_keys, "key long, node long")
    shared = stored(keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
                    .where("hub < last").drop("last"), "keys")
    members = stored(keys.join(shared, "key"), "members")
    needed = members.select("node").distinct()
    sets = stored(texts.withColumnRenamed("doc_id", "node").join(needed, "node")
                  .select("node", _set(F.col("text"), size).alias("s")).select("node", "s.*")
                  .withColumn("n", (F.length("members") / 8).cast("long")), "sets").where("n > 0")
    hubs = members.where("hub != node").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(_confirmed(hubs, sets, percent), "links")
    linked = stored(components(links), "components")
    more = stored(_search(members, linked, sets, percent), "links")
    if more.head(1):
        linked = stored(components(links.unionByName(more)), "components")
    of_digest = stored(nodes.select("digest", "node").join(linked, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component")), "classes")
    return sketches.join(of_digest, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), size=3, percent=85)
