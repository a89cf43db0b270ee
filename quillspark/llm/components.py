"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.storage import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """For each node ``u`` its lowest neighbour or itself; stored, so that a join with it can
    split the edges of a node that has very many."""
    return stored(edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low")), "lowest")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (two columns of longs, in any order), where
    ``component`` is the lowest node that can be reached.

    Alternates two steps until nothing changes: every node hands its lowest neighbour to its
    higher ones, then to its lower ones, which turns each component into a star.
    """
    a, b = edges.columns
    now = stored(edges.where(f"`{a}` != `{b}`").select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    before = None
    while before != (state := _state(now)):
        before = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        higher = both.join(_lowest(both), "u").where("v > u").select(
            F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        higher = stored(higher, "edges")
        now = stored(higher.join(_lowest(higher), "u").select(
            F.explode(F.array(F.struct("u", F.col("low").alias("v")),
                              F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
            .select("e.*").where("u != v").distinct(), "edges")
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
