"""Made-up languages: text decides where it can, other evidence where it can't."""

import random

import pytest

from quillspark.llm import language_id as li

LETTERS = {"aa": "abcde", "bb": "defgh"}
SCHEMA = "page_id long, text string, declared string, suffix string, host string, domain string, lang string"


def text(rng, lang, n=40):
    return " ".join("".join(rng.choices(LETTERS[lang], k=4)) for _ in range(n))


def labelled(spark, rows):
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(text(rng, lang), lang) for lang in LETTERS for _ in range(100)] + [(None, "aa"), ("x", None)]
    return li.learn(labelled(spark, rows))


def test_evidence_is_combined(spark, model):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        lang = "aa" if i % 2 else "bb"
        rows.append((i, text(rng, lang), lang, lang, f"{lang}.x.{lang}", f"x.{lang}", None))
    rows += [(1000, "", None, None, "aa.x.aa", "x.aa", None), (1001, None, "bb", None, None, None, None),
             (1002, "ddee", None, "aa", None, None, None), (1003, None, None, None, "new.x.bb", "x.bb", None),
             (1004, text(rng, "aa", 400), "bb", "bb", "bb.x.bb", "x.bb", None), (1005, None, None, None, None, None, None)]
    out = {r.page_id: r for r in li.identify(spark.createDataFrame(rows, SCHEMA).drop("lang"), *model).collect()}
    assert len(out) == len(rows) and all(0 < r.probability <= 1 for r in out.values())
    assert all(out[i].lang == ("aa" if i % 2 else "bb") for i in range(400))
    assert [out[i].lang for i in range(1000, 1005)] == ["aa", "bb", "aa", "bb", "aa"]
    assert out[1000].text_lang is None and out[1005].lang in LETTERS


def test_markup_and_address(spark):
    rows = [(1, "https://M.shop.example.FR:80/a?b", '<!DOCTYPE html><html class=x lang="fr-CA"><body><p>Bon'), (2, None, None)]
    got = li.page_evidence(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert tuple(got[0]) == (1, "Bon", "fr", "fr", "m.shop.example.fr", "example.fr")
    assert tuple(got[1]) == (2, "", None, None, None, None)


def test_empty_table(spark, model):
    assert li.identify(spark.createDataFrame([], SCHEMA).drop("lang"), *model).count() == 0


def test_rare_languages_are_known(spark, monkeypatch):
    monkeypatch.setattr(li, "MOST_ROWS", 100)
    rng = random.Random(3)
    rare = [(text(rng, "bb"), f"rare{k}") for k in range(5)] + [("long " * 20_000, "long")]
    names, table = li.learn(labelled(spark, [(text(rng, "aa"), "aa") for _ in range(3000)] + rare))
    assert names == ["aa", "long", *(f"rare{k}" for k in range(5))]
    assert all(len(set(row[:-1])) > 1 for row in table)


def test_accuracy_on_texts_not_learned_from(spark, model):
    rng = random.Random(4)
    rows = [(i, text(rng, "aa" if i % 2 else "bb", 5), None, None, None, None) for i in range(300)]
    out = li.identify(spark.createDataFrame(rows, SCHEMA.replace(", lang string", "")), *model).collect()
    assert sum(r.lang == ("aa" if r.page_id % 2 else "bb") for r in out) > 290


def test_frequencies_are_those_of_whole_texts(spark):
    texts = {"aa": ["ab" * 40_000 + "xyz", "xyzxyz"], "bb": ["Ab\nab"]}
    names, table = li.learn(labelled(spark, [(t, lang) for lang, own in texts.items() for t in own]))
    for lang, row in zip(names, table):
        seen = [t.lower().replace("\n", " ")[i:i + 3] for t in texts[lang] for i in range(len(t) - 2)]
        expected = sorted([(seen.count(gram) + 0.1) / (len(seen) + 0.1 * li.BUCKETS) for gram in set(seen)], reverse=True)
        assert sorted(li.np.exp(row[:-1]).tolist(), reverse=True)[:len(expected)] == pytest.approx(expected, rel=1e-3)
