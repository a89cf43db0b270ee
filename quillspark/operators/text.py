"""TF-IDF building blocks over a document table ``(id, text)``.

The long form ``(id, word, score)`` is canonical; :func:`pivot_terms` turns it wide over
a bounded vocabulary.  Plan shape of :func:`tfidf` on a table already partitioned by
document (e.g. after :func:`~quillspark.operators.versions.latest_per_key`):

* tokenising, exploding and counting terms per document reuse that partitioning (no
  shuffle; ``Generate`` keeps the child's hash partitioning);
* document frequency is one partially aggregated shuffle on ``word`` -- frequent words
  are pre-counted per task, so a word present in every document is not a hot key;
* the vocabulary is a top-k (``TakeOrderedAndProject``) of at most ``vocab_size`` rows,
  the only thing broadcast;
* N is a scalar subquery, evaluated once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillspark.functions.text import (
    coded_tokens,
    distinct_term_count,
    token_count,
    word_tokens,
)
from quillspark.storage import stored


def tokenized(docs: DataFrame, id_col: str, text_col: str, coded: bool = False,
              keep: Sequence[str] = (), distinct_terms: bool = False) -> DataFrame:
    """``(id, *keep, tokens, n_tokens[, n_terms])``: one row per document, NULL text -> 0.

    ``n_terms`` (distinct tokens) is only computed when asked for: de-duplicating long
    string arrays costs about as much as tokenising them.
    """
    toks = coded_tokens(text_col) if coded else word_tokens(text_col)
    out = (docs.select(id_col, *keep, toks.alias("tokens"))
           .withColumn("n_tokens", token_count("tokens")))
    if distinct_terms:
        out = out.withColumn("n_terms", distinct_term_count("tokens"))
    return out


def explode_tokens(tok: DataFrame, id_col: str, keep: Sequence[str] = (),
                   with_pos: bool = False) -> DataFrame:
    """One row per token occurrence; ``pos`` is the 1-based position when requested.

    Uses the outer explode and drops its NULL row (tokens are never NULL): for a plain
    explode Spark infers ``size(tokens) > 0`` and pushes it below the projection that
    computes the tokens, which would tokenise every document twice.
    """
    if with_pos:
        return (tok.select(id_col, *keep, F.posexplode_outer("tokens").alias("pos0", "token"))
                .where(F.col("token").isNotNull())
                .select(id_col, *keep, (F.col("pos0") + 1).cast("int").alias("pos"), "token"))
    return explode_words(tok.select(id_col, *keep, "tokens"), "tokens")


def explode_words(df: DataFrame, tokens: str = "tokens", alias: str = "word") -> DataFrame:
    """Replace the ``tokens`` array column by one row per element (``alias``), without the
    inferred size filter that would recompute the array (see :func:`explode_tokens`)."""
    others = [c for c in df.columns if c != tokens]
    return (df.select(*others, F.explode_outer(tokens).alias(alias))
            .where(F.col(alias).isNotNull()))


def with_counted_terms(tok: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``terms``, an array of ``(word, n)``: each term and its occurrences."""
    others = [c for c in tok.columns if c != "tokens"]
    words, starts = F.col("_words"), F.col("_starts")
    first_of_its_kind = F.filter(F.sequence(F.lit(0), F.size(words) - 1),
                                 lambda i: (i == 0) | (F.get(words, i) != F.get(words, i - 1)))
    counted = F.transform(starts, lambda at, k: F.struct(
        F.get(words, at).alias("word"),
        (F.coalesce(F.get(starts, k + 1), F.size(words)) - at).cast("long").alias("n")))
    return (tok.select(*others, F.sort_array("tokens").alias("_words"))  # equal words stand together
            .withColumn("_starts", F.when(F.size(words) > 0, first_of_its_kind))
            .select(*others, counted.alias("terms")))


def term_counts(tok: DataFrame, id_col: str, keep: Sequence[str] | None = None,
                repeated_ids: bool = False) -> DataFrame:
    """``(id, word, n, *keep)``: occurrences of each term per document.

    ``tok`` has one row per document, so its words are counted inside the row: a task holds one
    document's words at a time, however many documents it reads.  Rows of
    :func:`with_counted_terms` are taken as they are.  ``keep`` are per-document
    columns to carry along (by default the length columns present).  With ``repeated_ids``, rows
    equal in id and ``keep`` are one document; adding up their counts takes a shuffle.
    """
    if keep is None:
        keep = [c for c in ("n_tokens", "n_terms") if c in tok.columns]
    keep = list(keep)
    rows = (tok.select(id_col, *keep, "terms") if "terms" in tok.columns
            else with_counted_terms(tok.select(id_col, *keep, "tokens")))
    counts = explode_words(rows, "terms", "_term").select(id_col, "_term.word", "_term.n", *keep)
    if repeated_ids:
        counts = counts.groupBy(id_col, *keep, "word").agg(F.sum("n").alias("n"))
    return counts.select(id_col, "word", "n", *keep)


def doc_lengths(tok: DataFrame, id_col: str) -> DataFrame:
    """``(id, n_tokens, n_terms)``: token count and distinct-term count per document."""
    return tok.select(id_col, "n_tokens", "n_terms")


def term_frequency(counts: DataFrame, norm: str = "tokens") -> Column:
    """Occurrences / document length; ``norm`` is ``"tokens"`` or ``"distinct"`` terms."""
    denom = {"tokens": "n_tokens", "distinct": "n_terms"}[norm]
    return F.col("n").cast("double") / F.col(denom)


def document_frequency(counts: DataFrame, word_col: str = "word") -> DataFrame:
    """``(word, num_docs)``: documents containing each term.

    ``counts`` has one row per (document, term), so a plain count is exact and partially
    aggregated before the shuffle.
    """
    return counts.groupBy(word_col).agg(F.count(F.lit(1)).alias("num_docs"))


def corpus_size(docs: DataFrame) -> Column:
    """N as a scalar subquery: the number of document rows (one row per document)."""
    return docs.agg(F.count(F.lit(1))).scalar()


def top_terms(doc_freq: DataFrame, k: int = 100, score: str = "num_docs",
              word_col: str = "word") -> DataFrame:
    """The ``k`` terms with the greatest ``score``, ties to the smaller term (code points)."""
    return doc_freq.orderBy(F.col(score).desc(), F.col(word_col).asc()).limit(k)


def ranked(top: DataFrame, score: str = "num_docs", word_col: str = "word") -> DataFrame:
    """Number the rows of an already limited top-k table 1..k in score order."""
    w = Window.orderBy(F.col(score).desc(), F.col(word_col).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def restrict_vocabulary(df: DataFrame, vocab: DataFrame, word_col: str = "word") -> DataFrame:
    """Keep rows whose term is in ``vocab``; ``vocab`` must be a bounded top-k table."""
    return df.join(F.broadcast(vocab), word_col)


def tfidf_weight(tf: Column, num_docs: Column, n_docs: Column) -> Column:
    """``tf * ln(N / df)``: no smoothing, no normalisation; 0 for a term in every document."""
    return tf * F.log(n_docs.cast("double") / num_docs)


def tfidf(docs: DataFrame, id_col: str, text_col: str, vocab_size: int | None = 100,
          coded: bool = False, norm: str = "tokens", repeated_ids: bool = False) -> DataFrame:
    """TF-IDF in long form ``(id, word, tf_idf)``.

    ``docs`` holds one row per document (N counts all of them, token-less ones too); where ids
    may repeat, ``repeated_ids`` adds up the words of copies (:func:`term_counts`).
    The defaults are the specified job: normalised tokens, tf over the token count and
    the ``vocab_size`` terms in most documents.  ``coded=True, norm="distinct",
    vocab_size=None`` gives the strip-first variant.
    """
    tok = tokenized(docs, id_col, text_col, coded=coded, distinct_terms=(norm == "distinct"))
    # Both the vocabulary and the scores come from these counts: texts are tokenised once.
    counts = stored(term_counts(tok, id_col, repeated_ids=repeated_ids), "term-counts")
    df_ = document_frequency(counts)
    if vocab_size is not None:
        df_ = top_terms(df_, vocab_size)
        scored = restrict_vocabulary(counts, df_)
    else:
        # Whole vocabulary: a join on word.  Frequencies are stored first, as Spark only
        # splits a hot word's rows if neither side comes straight from an aggregation.
        scored = counts.join(stored(df_, "document-frequencies"), "word")
    n_docs = corpus_size(docs)
    return scored.select(
        id_col, "word",
        tfidf_weight(term_frequency(scored, norm), F.col("num_docs"), n_docs).alias("tf_idf"))


def fetch_vocabulary(counts: DataFrame, k: int) -> list[tuple[str, int]]:
    """The top-``k`` terms with their document frequencies, fetched to the driver.

    Bounded by ``k`` rows.  Needed when the terms become column names (a wide matrix);
    the returned rows then feed :func:`score_with_vocabulary`, so the corpus is not
    counted a second time to recompute them.
    """
    return [(r.word, int(r.num_docs)) for r in top_terms(document_frequency(counts), k).collect()]


def score_with_vocabulary(docs: DataFrame, vocab: list[tuple[str, int]], n_docs: Column,
                          norm: str = "tokens") -> DataFrame:
    """Replace ``terms`` by ``tf_idf``, a map from each fetched term in a document to its score.

    ``docs`` has one row per document (:func:`with_counted_terms`), which is scored by itself.
    """
    table = docs.sparkSession.createDataFrame(vocab, "word string, num_docs long")
    weights = table.select("word", tfidf_weight(F.lit(1.0), F.col("num_docs"), n_docs).alias("weight")).collect()
    words = F.array(*[F.lit(r.word) for r in weights]).cast("array<string>")
    values = F.array(*[F.lit(r.weight) for r in weights]).cast("array<double>")
    length = F.col({"tokens": "n_tokens", "distinct": "n_terms"}[norm])
    listed = F.filter("terms", lambda t: t.word.isin([r.word for r in weights]))
    scores = F.transform(listed, lambda t: F.struct(t.word, (
        t.n.cast("double") / length * F.get(values, (F.array_position(words, t.word) - 1).cast("int")))))
    return docs.select(*[c for c in docs.columns if c != "terms"], F.map_from_entries(scores).alias("tf_idf"))


def tfidf_as_coded(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Strip-first TF-IDF: strip before lower-casing, keep empty tokens, tf over distinct terms, all terms."""
    return tfidf(docs, id_col, text_col, vocab_size=None, coded=True, norm="distinct")


def pivot_terms(scores: DataFrame, id_col: str, terms: Sequence[str], prefix: str = "t_",
                word_col: str = "word", value_col: str = "tf_idf") -> DataFrame:
    """Long to wide over an explicit, bounded term list; absent cells are 0.0.

    Columns are ``prefix + term`` so a term equal to the key's name, or ``""``, still gives
    a distinct, named column.  Passing the values avoids the extra job Spark would run to
    discover them.  Only documents with at least one listed term get a row.

    Where ``value_col`` is a map from terms to values (:func:`score_with_vocabulary`), every row
    is a document already: each gives one row, with its other columns, and nothing is grouped.
    """
    if isinstance(scores.schema[value_col].dataType, T.MapType):
        return scores.select(*[c for c in scores.columns if c != value_col], *[
            F.coalesce(F.col(value_col)[t], F.lit(0.0)).alias(prefix + t) for t in terms])
    listed = scores.where(F.col(word_col).isin(list(terms)))
    if not terms:
        return listed.select(id_col).distinct()
    # One row per document leaves each task, where pivot() would send every (document, term) first.
    return listed.groupBy(id_col).agg(*[
        F.coalesce(F.max(F.when(F.col(word_col) == t, F.col(value_col))), F.lit(0.0)).alias(prefix + t) for t in terms])


def group_top_terms(docs: DataFrame, group_col: str, text_col: str, k: int) -> DataFrame:
    """TF-IDF where one document is the concatenation of all rows sharing ``group_col``.

    Returns ``(group, rank, word, tf_idf)``: each group's ``k`` highest-scoring terms, ties
    to the smaller term.  Term counts are aggregated per (group, word) with map-side
    combining, and a group's total is counted apart from its words, so no step but the last
    needs a group's rows together; that one gets ``k`` rows of each group from every task.
    N counts every group present, including groups without tokens.
    """
    tok = docs.select(group_col, word_tokens(text_col).alias("tokens"))
    counts = stored(explode_words(tok).groupBy(group_col, "word").agg(F.count(F.lit(1)).alias("n")), "term-counts")
    frequencies = stored(document_frequency(counts), "document-frequencies")
    totals = stored(counts.groupBy(group_col).agg(F.sum("n").alias("total")), "totals")
    n_groups = docs.select(group_col).distinct().agg(F.count(F.lit(1))).scalar()
    scored = (counts.join(totals, group_col).join(frequencies, "word")
              .withColumn("tf_idf", tfidf_weight(F.col("n") / F.col("total"),
                                                 F.col("num_docs"), n_groups)))
    order = Window.partitionBy(group_col).orderBy(F.col("tf_idf").desc(), F.col("word").asc())
    return (scored.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select(group_col, "rank", "word", "tf_idf"))
