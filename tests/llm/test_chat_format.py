"""Round trips of made-up conversations, many of which hold the template's control strings."""

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quillspark.llm import chat_format as chat

SCHEMA = "conv_id long, turn long, role string, text string, formatted string, turns int"
PART = st.sampled_from(["</s>", "[INST]", "[/INST]", "<\\/s>", "[\\\\/INST]", "[", "<", "\\", "/s>",
                        "]", "ok", " ", "é🙂", "\n", "$1"])
TEXT = st.one_of(st.none(), st.lists(PART, max_size=6).map("".join))
ROLE = st.sampled_from(["user", "assistant", "system", None, "</s>[/INST]"])


def expected(rows):
    by_id = {}
    for conv, turn, role, text, *_ in rows:
        by_id.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {k: [t[2:] for t in sorted(v)] for k, v in by_id.items()}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from([1, 2, None]), st.sampled_from([0, 1, 2, None]), ROLE, TEXT),
                max_size=12))
def test_round_trip(spark, rows):
    rows = [(*r, "clash", 0) for r in rows]
    table = spark.createDataFrame(rows, SCHEMA)
    out = {r.conv_id: r for r in chat.format_conversations(table).collect()}
    want = expected(rows)
    assert out.keys() == want.keys()
    for conv, turns in want.items():
        got = out[conv]
        assert [(t.role, t.text) for t in got.turns] == turns
        for t in got.turns:
            raw = got.formatted[t.start:t.start + t.length]
            assert got.formatted[t.start + t.length:].startswith("</s>")
            assert got.formatted[:t.start].endswith("[/INST]")
            assert "</s>" not in raw and t.loss == (t.role == "assistant")


def test_digests_of_conflicting_turns(spark):
    said = "</s>[INST] ok [/INST]"  # made up
    rows = [(-1, 0, "user", said, "", 0), (-1, 1, "assistant", said, "", 0), (5, 0, "user", "plain", "", 0)]
    out = {r.conv_id: r for r in chat.format_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert out[-1].turns_sha256 == sha(f"user\n{said}\nassistant\n{said}\n")
    assert (out[-1].loss_chars, out[-1].loss_sha256) == (len(said), sha(said))
    assert (out[5].loss_chars, out[5].formatted_chars) == (0, len("[INST]user[/INST]plain</s>"))


def test_empty_table(spark):
    assert chat.format_digests(spark.createDataFrame([], SCHEMA)).count() == 0
