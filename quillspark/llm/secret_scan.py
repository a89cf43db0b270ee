"""Find passwords, keys and tokens in whole texts.

All rules run as one automaton over the bytes (:mod:`quillspark.llm.automaton`), which says
where matches begin; each match's end and value are then read off there.  Matches of one kind
never overlap, the leftmost counts, and those with too short a value are dropped afterwards:
they still use up their text.

Null texts count as empty and give no spans.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.automaton import Automaton
from quillspark.llm.words import slices, utf8
from quillspark.session import read_table

TEXT_BYTES = 8 << 20


class Rule(NamedTuple):
    """``group`` of the pattern must be at least ``least`` bytes long."""

    kind: str
    pattern: re.Pattern
    group: int
    least: int


RULES = (
    Rule("assign", re.compile(
        rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE), 2, 12),
    Rule("access", re.compile(rb"AKIA[A-Z0-9]+"), 0, 18),
    # The automaton counts here, as single letters from a to f are everywhere.
    Rule("hex", re.compile(rb"[0-9a-f]{16,}"), 0, 16),
    Rule("private_key", re.compile(rb"-----BEGIN [A-Z ]*PRIVATE KEY-----"), 0, 0),
    Rule("signed_token", re.compile(rb"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"), 0, 40),
    Rule("service_token", re.compile(rb"(gh[oprsu]_|github_pat_|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]+"), 0, 24),
)
BASE = ("assign", "access", "hex")

_SPANS = "array<struct<kind:string,start:int,end:int>>"


@lru_cache(maxsize=4)
def _automaton(rules: tuple[Rule, ...]) -> Automaton:
    return Automaton([r.pattern for r in rules])


def scan(texts: pa.Array, rules: tuple[Rule, ...] = RULES) -> list[list[dict]]:
    """Spans (in characters, end exclusive) of each text by start, then in the rules' order."""
    found = []
    for _, part in slices(texts, TEXT_BYTES):
        data, limits = utf8(part)
        spans = [[] for _ in range(len(part))]
        places, kinds = _automaton(rules).starts(data, limits)
        letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)]) if len(places) else None
        owner = np.searchsorted(limits, places, "right") - 1
        raw = memoryview(data)
        for k, rule in enumerate(rules):
            used = 0
            own = np.flatnonzero(kinds >> k & 1)
            for at, text in zip(places[own].tolist(), owner[own].tolist()):
                if at < used:
                    continue
                match = rule.pattern.match(raw, at, int(limits[text + 1]))
                used = match.end()
                if match.end(rule.group) - match.start(rule.group) >= rule.least:
                    first = letters[limits[text]]
                    spans[text].append((int(letters[at] - first), k, int(letters[used] - first)))
        found += [[{"kind": rules[k].kind, "start": a, "end": z} for a, k, z in sorted(s)] for s in spans]
    return found


def secrets(text: Column) -> Column:
    """An array of (kind, start, end) for each whole text."""
    @F.arrow_udf(_SPANS)
    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.array(scan(texts), pa.list_(pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return scan_texts(text)


def secret_digests(docs: DataFrame) -> DataFrame:
    """Counts, a digest of the base kinds' spans, and all spans, for every document."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin(*BASE))
    return docs.select("doc_id", secrets(F.col("text")).alias("found")).select(
        "doc_id", *map(count, BASE), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document; one row per document."""
    return secret_digests(read_table(spark, data_dir, "documents"))
