"""The whole pipeline over small made-up documents, odd rows included."""

import random

import corpus_pipeline
from quillspark.llm import bpe


def prose(rng, n=80):
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(6)
    clean = [prose(rng) for _ in range(300)]
    toxic = [f"{prose(rng, 20)}. vilegit {prose(rng, 20)}" for _ in range(60)]  # a made-up insult
    item = prose(rng, 30)
    rows = [(i, t) for i, t in enumerate(clean + toxic)]
    rows += [(400, clean[0]), (401, clean[1].replace(" ", "\n")), (401, clean[1]),
             (402, " ".join(clean[2].split()[:-2] + ["new", "end"])), (403, f"{prose(rng)} {item} {prose(rng)}"),
             (404, None), (404, None), (None, prose(rng))]
    table = spark.createDataFrame([(i, t, "en", 1) for i, t in rows], "doc_id long, text string, kept string, row int")
    table.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 300)) for i in range(360)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = [r.text for r in out]
    assert set(out[0].asDict()) == {"doc_id", "text", "kept", "row", "token_ids", "decoded"}
    assert not any("vilegit" in (t or "") or item in (t or "") for t in texts)
    assert sum(t is None for t in texts) == 1 and sum(r.doc_id is None for r in out) == 1
    assert len({tuple((t or "").split()) for t in texts}) == len(texts)
    assert {clean[k] for k in range(3, 300)} <= set(texts) and len(texts) == 302
    vocabulary = bpe.load_vocabulary(bpe.vocabulary_path())
    assert all(r.decoded.replace("</w> ", " ").replace("</w>", "").replace(" ", "") ==
               "".join(vocabulary.split(r.text or "")) for r in out)
