"""Tag analytics over ``;``-joined tag lists.

Counting is always partially aggregated before its shuffle on ``tag``, so a tag carried by
a large share of rows is pre-counted inside every task and never lands on one reducer
as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillspark.functions.tags import normalized_tag_set, split_tags, trim_blanks
from quillspark.operators.text import explode_words
from quillspark.storage import stored


def explode_tags(df: DataFrame, col: str, keep=(), sep: str = ";", trim: bool = False,
                 with_pos: bool = False) -> DataFrame:
    """One row per non-empty tag of ``col``, keeping ``keep`` columns of the parent row.

    ``pos`` (1-based) counts every piece of the split, empty ones included.  With
    ``trim`` the pieces lose surrounding white space before empty ones are dropped.
    """
    exploded = df.select(*keep, F.posexplode_outer(split_tags(col, sep)).alias("_pos", "tag"))
    if trim:
        exploded = exploded.withColumn("tag", trim_blanks("tag"))
    out = exploded.where(F.col("tag").isNotNull() & (F.col("tag") != ""))
    cols = list(keep) + ([(F.col("_pos") + 1).cast("int").alias("pos")] if with_pos else [])
    return out.select(*cols, "tag")


def tag_counts(df: DataFrame, col: str, sep: str = ";", trim: bool = False) -> DataFrame:
    """``(tag, cnt)``: occurrences of every non-empty tag; repeats count each time."""
    return (explode_tags(df, col, sep=sep, trim=trim)
            .groupBy("tag").agg(F.count(F.lit(1)).alias("cnt")))


def top_tags(df: DataFrame, col: str, k: int = 1, sep: str = ";") -> DataFrame:
    """The ``k`` most frequent tags, ties to the smaller tag, as a bounded top-k."""
    return tag_counts(df, col, sep).orderBy(F.col("cnt").desc(), F.col("tag").asc()).limit(k)


def top_items_per_top_tag(df: DataFrame, col: str, score: str, key: str, name: str,
                          n_tags: int = 10, sep: str = ";") -> DataFrame:
    """For each of the ``n_tags`` most frequent tags, the item with the greatest ``score``.

    Ties go to the smaller ``name``, then the smaller ``key``.  The top-tag table has at
    most ``n_tags`` rows and is broadcast; the per-tag pick is ``row_number() = 1``, which
    Spark cuts to one row per tag inside each task before the shuffle (window group
    limit), so a tag carried by a third of all items costs no more than any other.
    """
    top = top_tags(df, col, n_tags, sep)
    top = top.withColumn("tag_rank", F.row_number().over(
        Window.orderBy(F.col("cnt").desc(), F.col("tag").asc())).cast("int"))
    items = explode_tags(df.where(F.col(score).isNotNull()), col, keep=(key, name, score),
                         sep=sep)
    cand = items.join(F.broadcast(top.select("tag", "tag_rank")), "tag")
    order = Window.partitionBy("tag").orderBy(F.col(score).desc(), F.col(name).asc(),
                                              F.col(key).asc())
    return (cand.withColumn("_rn", F.row_number().over(order)).where("_rn = 1")
            .select("tag_rank", "tag", key, name, score))


def normalized_tags(df: DataFrame, col: str, key: str, keep=(), sep: str = ";") -> DataFrame:
    """``(key, *keep, tag)``: one row per item and distinct normalised tag.

    Items are de-duplicated on ``key`` first (rows sharing a key are copies), so each
    (item, tag) pair appears once; the tag set itself is de-duplicated inside the row.
    """
    items = df.select(key, *keep, col).dropDuplicates([key])
    return explode_words(items.select(key, *keep, normalized_tag_set(col, sep).alias("tags")),
                         "tags", "tag")


def tag_item_counts(df: DataFrame, col: str, key: str, score: str, sep: str = ";"
                    ) -> DataFrame:
    """``(tag, n_items, n_score)``: distinct items and the sum of their scores per tag."""
    pairs = normalized_tags(df, col, key, keep=(score,), sep=sep)
    return pairs.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.coalesce(F.sum(score), F.lit(0)).cast("long").alias("n_score"))


def approx_tag_item_counts(df: DataFrame, col: str, key: str, sep: str = ";",
                           lg_entries: int = 12) -> DataFrame:
    """``(tag, n_items)`` estimated with one theta sketch per tag, without de-duplication.

    Sketches are merged map-side, so repeated rows and hot tags cost one small sketch per
    task.  A theta sketch stores hashes exactly until it holds ``2**lg_entries`` of them,
    so tags with fewer items are counted exactly; beyond that the relative standard error
    is about ``2**(-lg_entries/2)`` (1.6% at the default).
    """
    tagged = explode_words(df.select(key, normalized_tag_set(col, sep).alias("tags")),
                           "tags", "tag")
    return tagged.groupBy("tag").agg(
        F.round(F.theta_sketch_estimate(F.theta_sketch_agg(key, lg_entries))).cast("long")
        .alias("n_items"))


def tag_pair_counts(df: DataFrame, col: str, key: str, min_items: int = 5, sep: str = ";"
                    ) -> DataFrame:
    """``(tag_a, tag_b, n_items)`` for tag pairs carried together by ``min_items`` items.

    Tags on fewer than ``min_items`` items cannot be in a qualifying pair, so they are
    dropped first (one partially aggregated count per tag, then a semi-join that adaptive
    execution broadcasts when the frequent tags are few).  Each item's remaining tags are
    regrouped from its own rows and sorted, and its pairs are emitted one by one; they
    are counted with map-side combining.  No join pairs rows with each other: the
    work is the sum of the squared pruned list lengths, not of any group size.
    """
    items = normalized_tags(df, col, key)
    frequent = (items.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= min_items).select("tag"))
    # Stored, so that a join too large to broadcast can split a hot tag's rows.
    kept = items.join(stored(frequent, "frequent-tags"), "tag", "left_semi")
    tags = kept.groupBy(key).agg(F.array_sort(F.collect_list("tag")).alias("tags"))
    firsts = tags.select("tags", F.posexplode("tags").alias("at", "tag_a"))
    pairs = firsts.select("tag_a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("tag_b"))
    return (pairs.groupBy("tag_a", "tag_b")
            .agg(F.count(F.lit(1)).alias("n_items"))
            .where(F.col("n_items") >= min_items))
