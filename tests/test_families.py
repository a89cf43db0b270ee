"""Families of tags against a plain computation, and planted groups."""

from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import pytest

from quillspark.operators.families import spread_labels
from quillspark.plans.catalogue import tag_families


def _families(artists):
    n, pairs = Counter(), Counter()
    for tags in artists:
        n.update(tags)
        pairs.update(combinations(sorted(tags), 2))
    links = defaultdict(dict)
    for (a, b), both in pairs.items():
        if both >= 5 and both * len(artists) >= 2 * n[a] * n[b]:
            links[a][b] = links[b][a] = both * len(artists) - n[a] * n[b]
    label = {tag: tag for tag in n}
    for _ in range(20):
        new = {}
        for tag, near in links.items():
            heard = Counter({label[tag]: max(near.values())})
            for other, weight in near.items():
                heard[label[other]] += weight
            new[tag] = min(heard, key=lambda k: (-heard[k], k))
        label |= new
    groups = defaultdict(list)
    for tag in n:
        groups[label[tag]].append(tag)
    return {(t, n[t], min(g, key=lambda k: (-n[k], k)), len(g)) for g in groups.values() for t in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_plain_computation(spark, data_root, folder):
    rows = duckdb.sql(f"SELECT mbid, any_value(tags_lastfm) FROM '{data_root}/{folder}/artists.parquet' GROUP BY mbid").fetchall()
    artists = [tags for _, text in rows if (tags := {t for part in (text or "").split(";") if (t := part.strip().lower())})]
    assert set(map(tuple, tag_families(spark, f"{data_root}/{folder}").collect())) == _families(artists)


def test_planted_groups_are_found_under_any_partitioning(spark):
    links = [(a, b, 10) for group in ("abcd", "wxyz") for a, b in combinations(group, 2)] + [("d", "w", 1)]
    items = spark.createDataFrame([(k,) for k in "abcdwxyz!"], "item string")
    for parts in (1, 7):
        found = spread_labels(items, spark.createDataFrame(links, "a string, b string, weight long").repartition(parts))
        assert dict(map(tuple, found.collect())) == dict.fromkeys("abcd", "a") | dict.fromkeys("wxyz", "w") | {"!": "!"}
