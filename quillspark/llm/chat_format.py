"""Render conversations as training text, with a round trip through the template's grammar.

A turn reads ``[INST]role[/INST]text</s>``.  Texts may hold these control strings themselves;
each rendered turn is therefore parsed again, and one that doesn't come back as it went in is
escaped: a backslash goes inside every control string (``</s>`` becomes ``<\\/s>``, which in
turn becomes ``<\\\\/s>``), and parsing takes one away.  The parser is deterministic: split at
``</s>``, then at the first ``[/INST]``.  Everything is a DataFrame expression.

Null roles and texts count as empty.  Turns go by turn number (null first), then role and text,
so repeated rows stand side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
_ESCAPE = r"([<\[])(\\*)(/s>|/?INST\])"
_UNESCAPE = r"([<\[])\\(\\*)(/s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put one more backslash into every control string; reversed by :func:`unescape`."""
    return F.regexp_replace(text, _ESCAPE, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _UNESCAPE, "$1$2$3")


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(CLOSE), text, F.lit(END))


def parse(rendered: Column) -> Column:
    """The turns of a rendered text as an array of (role, text, role_length, length), without
    escapes; the lengths are those of the rendered form."""
    def turn(part: Column) -> Column:
        close = F.instr(part, CLOSE)
        raw = F.substring(part, close + len(CLOSE), F.length(part))
        role = F.substring(part, F.lit(len(OPEN) + 1), close - len(OPEN) - 1)
        return F.struct(unescape(role).alias("role"), unescape(raw).alias("text"),
                        F.length(role).alias("role_length"), F.length(raw).alias("length"))

    parts = F.split(rendered, END)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def _safe(role: Column, text: Column) -> Column:
    """Render one turn as it is; escape it only if it doesn't come back identical."""
    plain = render_turn(role, text)
    back = parse(plain)
    same = (F.size(back) == 1) & (back[0]["role"] == role) & (back[0]["text"] == text)
    return F.when(same, plain).otherwise(render_turn(escape(role), escape(text)))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``turns``, an array of
    (role, text, start, length, loss) read back from ``formatted``.

    ``start`` and ``length`` (characters, from 0) locate the turn's text in ``formatted``, and
    ``loss`` marks the turns that a model learns to write: those of the assistant.  A
    conversation that would not come back identical fails the job.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"),
                                 _safe(role, text).alias("rendered"))
    before = (Window.partitionBy("conv_id").orderBy("turn", "role", "text")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = turns.withColumn("start", F.coalesce(F.sum(F.length("rendered")).over(before), F.lit(0)))
    source = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "start", "rendered")))
    whole = placed.groupBy("conv_id").agg(source.alias("source")).select(
        "conv_id", "source", F.array_join("source.rendered", "").alias("formatted"))
    parsed = whole.select("*", parse(F.col("formatted")).alias("parsed"))
    same = (F.col("parsed.role") == F.col("source.role")) & (F.col("parsed.text") == F.col("source.text"))
    lost = F.raise_error(F.concat(F.lit("not reversible: conversation "), F.col("conv_id").cast("string")))
    ends = F.zip_with("parsed", "source.start", lambda turn, start: F.struct(
        turn["role"].alias("role"), turn["text"].alias("text"),
        (start + F.lit(len(OPEN) + len(CLOSE)) + turn["role_length"]).alias("start"),
        turn["length"].alias("length"), (turn["role"] == "assistant").alias("loss")))
    return parsed.select("conv_id", "formatted", F.when(same, ends).otherwise(lost).alias("turns"))


def format_digests(conversations: DataFrame) -> DataFrame:
    """Digests of what :func:`format_conversations` wrote, read back from its output."""
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: t["text"]), "")
    return format_conversations(conversations).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
