"""The tokenisers agree with a plain-Python statement of their rules on random text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quillspark.functions.text import coded_tokens, word_tokens

# Letters with case, digits, blanks and line breaks, punctuation, accents, other scripts
# and emoji, so every branch of the rules is exercised.
ALPHABET = st.sampled_from(list("abcXYZ09 \t\r\n.,!-'\"éÉçßñÅ東京Ωω🙂İ"))
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=40)), min_size=1, max_size=60)


def spec_tokens(text):
    if text is None:
        return None
    s = re.sub(r"[\t\r\n]", " ", text.lower())
    s = re.sub(r"[^a-z0-9 ]", "", s)
    return [t for t in s.split(" ") if t != ""]


def strip_first_tokens(text):
    if text is None:
        return None
    return re.sub(r"[^a-z0-9 ]", "", text).lower().split(" ")


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_tokenisers_follow_their_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", word_tokens("t").alias("a"), coded_tokens("t").alias("b")).collect()
    for r in rows:
        assert r.a == spec_tokens(texts[r.i])
        assert r.b == strip_first_tokens(texts[r.i])
        assert r.a is None or all(re.fullmatch(r"[a-z0-9]+", tok) for tok in r.a)
