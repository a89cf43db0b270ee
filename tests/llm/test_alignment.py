"""Links and groups of tokens against merging one text at a time, with the libraries' own ids."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from quillspark.llm import alignment

# Made up, with control strings and odd characters.
TEXTS = [None, "", " ", "Hello world", "  two  spaces ", "<|endoftext|></s> <s>x", "été 日本語 🙂🙂", "a▁b", "x\n\n\ty\r\n",
         "tokenisation " * 400, "  \x00\x1f", "aaaaaaaaaaaaaaaa" * 50, "Hello world", "ﬁ ① Å"]


def expected(texts):
    v = alignment.load(os.environ["TOKENIZER_DIR"])
    out, counts = [], Counter()
    for text in texts:
        sides = []
        for ids, table in ((v.first.library.encode(" " + (text or ""), add_special_tokens=False).ids, v.first_bytes),
                           (v.second.encode(text or ""), v.second_bytes)):
            parts = [table.flat[table.begins[k]:table.begins[k] + table.sizes[k]].tobytes() for k in ids]
            same = bool(text) and b"".join(parts) == (" " + text).encode()
            ends = np.cumsum([len(p) for p in parts]).tolist()
            sides.append(list(zip(ids, [0, *ends], ends)) if same else None)
        a, b = sides if all(sides) else ([], [])
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e] if len(a) < 700 else None
        if links is None:
            links, k = [], 0
            for x, s, e in a:
                while b[k][2] <= s:
                    k += 1
                at = k
                while at < len(b) and b[at][1] < e:
                    links.append((x, b[at][0]))
                    at += 1
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [tuple([k for k, _, e in side if begin < e <= end] for side in (a, b)) for begin, end in zip([0, *cuts], cuts)]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        out.append((len(a), len(b), len(groups), links, written))
        counts.update(links)
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(n_a, n_b, n_g, len(links), written, sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links))
            for n_a, n_b, n_g, links, written in out]


@pytest.mark.parametrize("head", [alignment.HEAD, 5])
def test_against_one_text_at_a_time(spark, monkeypatch, head):
    monkeypatch.setattr(alignment, "HEAD", head)
    monkeypatch.setattr(alignment, "TEXT_BYTES", 300)
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, pairs string")
    table = alignment.align(rows.repartition(3), os.environ["TOKENIZER_DIR"])
    got = alignment.with_support(alignment.stored(table, "rows")).orderBy("doc_id").collect()
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in got] == expected(TEXTS)


def test_any_entry_gives_the_same_links():
    rng = random.Random(1)
    first, second = (np.array(sorted({*rng.sample(range(1, 999), 300), 999})) for _ in range(2))
    once, often = (sorted(zip(*(part.tolist() for part in alignment.lockstep(first, second, lane)))) for lane in (10_000, 3))
    assert once == often and len(once) == len(first) + len(second) - sum(t for *_, t in once)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    table = alignment.stored(alignment.align(none, os.environ["TOKENIZER_DIR"]), "rows")
    assert alignment.with_support(table).count() == 0
