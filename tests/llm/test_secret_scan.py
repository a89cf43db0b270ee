"""Spans from the combined automaton against each rule's own regex; all secrets are made up."""

import hashlib
import random
import re

import pyarrow as pa

from quillspark.llm import secret_scan
from quillspark.llm.automaton import Automaton

BITS = ["password", "TOKEN", "secret", "api_key", "apikey", '"', "'", " ", ":", "=", "abcdef0123456789",
        "AKIA", "ABCDEFGH1234567", "é", "\n", "-", ".", "eyJ", "ghp_", "x", "0123", "-----BEGIN ", "RSA ",
        "PRIVATE KEY-----", ","]


def expected(text):
    spans = []
    for k, rule in enumerate(secret_scan.RULES):
        pattern = rule.pattern.pattern.decode().replace("{16,}", "+")
        flags = re.IGNORECASE | re.ASCII if rule.pattern.flags & re.IGNORECASE else 0
        for m in re.finditer(pattern, text or "", flags):
            if len(m[rule.group]) >= rule.least:
                spans.append((m.start(), k, m.end()))
    return [{"kind": secret_scan.RULES[k].kind, "start": a, "end": z} for a, k, z in sorted(spans)]


def test_random_texts():
    random.seed(1)
    texts = ["".join(random.choices(BITS, k=random.randint(0, 25))) for _ in range(5000)]
    texts += [None, "", "f" * 70_000, "token=short secret: abcdefghijklmnop", "token=secret: abcdefghijklmnop"]
    assert secret_scan.scan(pa.array(texts)) == [expected(t) for t in texts]


def test_automaton_finds_every_start():
    rules = [re.compile(rb"ab+c?"), re.compile(rb"(ba|[^a]c){2}", re.IGNORECASE)]
    data = "abbcabaBAxcxcab"
    places, kinds = Automaton(rules).starts(*secret_scan.utf8(pa.array([data])))
    got = {(p, k) for p, bits in zip(places, kinds) for k in range(2) if bits >> k & 1}
    assert got == {(p, k) for p in range(len(data)) for k, r in enumerate(rules) if r.match(data.encode(), p)}


def test_digests(spark):
    text = 'é password = "hunter2hunter2" 0123456789abcdef'
    rows = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (None, None, None)],
                                 "doc_id long, text string, found string")
    out = secret_scan.secret_digests(rows).orderBy("doc_id").collect()
    spans = "assign:2:28,hex:30:46"
    assert (out[0].n_assign, out[0].spans, out[0].base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
    assert [(r.n_assign, r.n_access, r.n_hex, r.spans) for r in out[1:]] == [(1, 0, 1, spans)] * 2
    assert out[1].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert secret_scan.secret_digests(rows.limit(0)).count() == 0
