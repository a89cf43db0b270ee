"""Families of items that are linked more strongly with each other than with the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.storage import stored


def spread_labels(items: DataFrame, links: DataFrame, rounds: int = 20) -> DataFrame:
    """``(item, label)`` after every item has taken, ``rounds`` times, the label that weighs most among its neighbours.

    ``links`` has each pair once as ``(a, b, weight)`` with positive weights.  An item's own label counts
    as one more neighbour's, as heavy as its heaviest link.  All items change at once and ties go to the
    smaller label, so the result is the same however rows are dealt.  Unlinked items keep their own name.
    """
    both = links.select("a", "b", "weight").union(links.select("b", "a", "weight"))
    own = both.groupBy("a").agg(F.max("weight").alias("weight")).select("a", F.col("a").alias("b"), "weight")
    edges = stored(both.union(own).toDF("item", "neighbour", "weight"), "links")
    linked = labels = stored(edges.where("item = neighbour").select("item", F.col("item").alias("label")), "labels")
    for _ in range(rounds):
        heard = edges.join(labels.withColumnRenamed("item", "neighbour"), "neighbour")
        sums = heard.groupBy("item", "label").agg(F.sum("weight").alias("weight"))
        # The smallest of (-weight, label) is the heaviest label, ties to the smaller one.
        new = stored(sums.groupBy("item").agg(F.min(F.struct(-F.col("weight"), "label")).alias("m")).select("item", "m.label"), "labels")
        settled = new.join(labels, ["item", "label"], "left_anti").isEmpty()
        labels = new
        if settled:
            break
    rest = items.select("item").join(linked, "item", "left_anti")
    return labels.unionByName(rest.select("item", F.col("item").alias("label")))
