"""Jobs over the artist catalogue and its raw comma-delimited files.

Every job takes ``(spark, data_dir)``; ``artists`` is the loaded catalogue and
``artist_csv_lines`` the raw files, one row per line.  Tables a job writes go to a fresh
folder under the session's shared work folder (see :mod:`quillspark.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillspark.functions.tags import split_tags, trim_blanks
from quillspark.ml.split import ordered_row_ids
from quillspark.operators import relational as rel
from quillspark.operators import tags as tg
from quillspark.operators.families import spread_labels
from quillspark.storage import stored
from quillspark.session import new_work_dir, read_table
from quillspark.sources.artist_lines import (
    ARTIST_COLUMNS,
    ARTIST_SCHEMA,
    parse_lines,
    validate_lines,
)
from quillspark.sources.catalog import create_table, load_append, load_overwrite, new_name

TAGS = "tags_lastfm"
LOAD_SCHEMA = T.StructType([T.StructField("line_id", T.LongType())] + list(ARTIST_SCHEMA))
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])


def _artists(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "artists").select(*ARTIST_COLUMNS)


def _lines(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "artist_csv_lines")


def artist_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse load of the raw files: declare the table, parse every line, append."""
    name = new_name("artist_load")
    table = create_table(spark, name, LOAD_SCHEMA, new_work_dir(spark, "artist-load"))
    load_append(parse_lines(_lines(spark, data_dir)), name)
    spark.catalog.refreshTable(name)
    return table.sparkSession.table(name)


def artist_csv_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked load: well-formed lines to the catalogue, the rest to a quarantine table.

    One pass parses and validates; the result is staged once so the two table writes do
    not parse the files twice.  Returns both tables' rows with their status.
    """
    root = new_work_dir(spark, "artist-validated")
    checked = validate_lines(_lines(spark, data_dir), keep=("line_id", "file_name"))
    staged_path = root + "/staged"
    checked.write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    catalogue, quarantine = new_name("artist_catalogue"), new_name("artist_quarantine")
    create_table(spark, catalogue, LOAD_SCHEMA, root + "/catalogue")
    create_table(spark, quarantine, QUARANTINE_SCHEMA, root + "/quarantine")
    load_append(staged.where("status = 'loaded'").select("line_id", *ARTIST_COLUMNS),
                catalogue)
    load_append(staged.where("status = 'rejected'")
                .select("line_id", "file_name", F.col("_line").alias("line"), "reason"),
                quarantine)
    for t in (catalogue, quarantine):
        spark.catalog.refreshTable(t)
    loaded = spark.table(catalogue).select(
        "line_id", F.lit("loaded").alias("status"), F.lit(None).cast("string").alias("reason"),
        *ARTIST_COLUMNS)
    rejected = spark.table(quarantine).select(
        "line_id", F.lit("rejected").alias("status"), "reason",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in ARTIST_SCHEMA])
    return loaded.unionByName(rejected)


def artist_catalogue_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue into a fresh table, then append the same batch again."""
    name = new_name("artist_catalogue")
    create_table(spark, name, ARTIST_SCHEMA,
                 new_work_dir(spark, "artist-catalogue"))
    load_append(_artists(spark, data_dir), name)
    load_append(_artists(spark, data_dir), name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def artist_catalogue_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the catalogue from the raw files, then replace its content with ``artists``."""
    name = new_name("artist_catalogue")
    create_table(spark, name, ARTIST_SCHEMA,
                 new_work_dir(spark, "artist-catalogue"))
    load_append(parse_lines(_lines(spark, data_dir)).select(*ARTIST_COLUMNS),
                name)
    load_overwrite(spark, _artists(spark, data_dir), name)
    return spark.table(name)


def catalogue_drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed raw lines without the rows whose ten catalogue fields are all NULL."""
    return rel.drop_empty_rows(parse_lines(_lines(spark, data_dir)), subset=ARTIST_COLUMNS)


def max_scrobble_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist(s) with the most plays, all ties and repeats included."""
    top = rel.rows_at_max(_artists(spark, data_dir), "scrobbles_lastfm")
    return top.select("mbid", "artist_mb", "scrobbles_lastfm")


def lastfm_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every exact, non-empty tag."""
    return tg.tag_counts(_artists(spark, data_dir), TAGS)


def lastfm_tag_counts_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every tag after trimming blanks around it (case still matters)."""
    return tg.tag_counts(_artists(spark, data_dir), TAGS, trim=True)


def top_lastfm_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single most frequent tag and its count."""
    return tg.top_tags(_artists(spark, data_dir), TAGS, k=1)


def top_artists_per_top_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the ten most frequent tags, the artist with the most plays."""
    return tg.top_items_per_top_tag(_artists(spark, data_dir), TAGS, "scrobbles_lastfm",
                                    "mbid", "artist_mb", n_tags=10)


def normalized_tag_artist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct artists and their plays per tag, tag case and blanks normalised."""
    c = tg.tag_item_counts(_artists(spark, data_dir), TAGS, "mbid", "scrobbles_lastfm")
    return c.select("tag", F.col("n_items").alias("n_artists"),
                    F.col("n_score").alias("n_scrobbles"))


def approx_tag_artist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct artists per normalised tag in one sketching pass."""
    c = tg.approx_tag_item_counts(_artists(spark, data_dir), TAGS, "mbid")
    return c.select("tag", F.col("n_items").alias("n_artists"))


def tag_pair_counts(spark: SparkSession, data_dir: str, min_artists: int = 5) -> DataFrame:
    """Pairs of normalised tags carried together by at least ``min_artists`` artists."""
    c = tg.tag_pair_counts(_artists(spark, data_dir), TAGS, "mbid", min_items=min_artists)
    return c.select("tag_a", "tag_b", F.col("n_items").alias("n_artists"))


def tag_pair_lift(spark: SparkSession, data_dir: str, min_artists: int = 5) -> DataFrame:
    """Tag pairs ranked by lift: how many times more artists carry both tags than would if the
    two had nothing to do with each other.

    The rank of a lift is the position of its first pair in the sorted order, so no task sees
    all pairs.
    """
    artists = _artists(spark, data_dir)
    tagged = tg.normalized_tags(artists, TAGS, "mbid")
    # Spark only splits the pairs of a common tag or lift if they don't meet a fresh aggregate.
    carried = stored(tagged.groupBy("tag").agg(F.count("*").alias("n")), "tag-counts")
    total = tagged.select("mbid").distinct().agg(F.count("*")).scalar()
    pairs = (tg.tag_pair_counts(artists, TAGS, "mbid", min_items=min_artists)
             .join(carried.select(F.col("tag").alias("tag_a"), F.col("n").alias("n_a")), "tag_a")
             .join(carried.select(F.col("tag").alias("tag_b"), F.col("n").alias("n_b")), "tag_b")
             .select("tag_a", "tag_b", F.col("n_items").alias("n_artists"),
                     (F.col("n_items") * total / (F.col("n_a") * F.col("n_b"))).alias("lift")))
    numbered = ordered_row_ids(pairs.withColumn("order", -F.col("lift")), ["order"], "place")
    ranks = stored(numbered.groupBy("lift").agg(F.min("place").alias("rank")), "lift-ranks")
    return numbered.join(ranks, "lift").select("tag_a", "tag_b", "n_artists", "lift", "rank")


def tag_families(spark: SparkSession, data_dir: str, min_artists: int = 5, min_lift: int = 2) -> DataFrame:
    """Families of tags that artists combine at least ``min_lift`` times as often as chance would have it.

    A family is named after its member with most artists.
    """
    artists = _artists(spark, data_dir)
    tagged = tg.normalized_tags(artists, TAGS, "mbid")
    carried = stored(tagged.groupBy("tag").agg(F.count("*").alias("n")), "tag-counts")
    total = F.lit(tagged.select("mbid").distinct().count()).cast("decimal(18,0)")
    together, apart = F.col("n_items") * total, F.col("n_a").cast("decimal(18,0)") * F.col("n_b")
    links = (tg.tag_pair_counts(artists, TAGS, "mbid", min_items=min_artists)
             .join(carried.select(F.col("tag").alias("tag_a"), F.col("n").alias("n_a")), "tag_a")
             .join(carried.select(F.col("tag").alias("tag_b"), F.col("n").alias("n_b")), "tag_b")
             .where(together >= min_lift * apart)
             .select(F.col("tag_a").alias("a"), F.col("tag_b").alias("b"), (together - apart).alias("weight")))
    labels = stored(spread_labels(carried.select(F.col("tag").alias("item")), links), "tag-labels")
    members = labels.withColumnRenamed("item", "tag").join(carried, "tag")
    families = stored(members.groupBy("label").agg(
        F.min(F.struct(-F.col("n"), "tag")).alias("first"), F.count("*").alias("n_tags")), "tag-families")
    return members.join(families, "label").select("tag", F.col("n").alias("n_artists"), F.col("first.tag").alias("family"), "n_tags")


def artist_source_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean record per artist from both sources, and whether they agree on it."""
    def pieces(*columns: str) -> F.Column:
        lists = [F.coalesce(F.transform(split_tags(c), lambda p: trim_blanks(p)), F.array().cast("array<string>"))
                 for c in columns]
        return F.array_sort(F.array_distinct(F.filter(F.concat(*lists), lambda p: p != "")))

    one, other = pieces("country_mb"), pieces("country_lastfm")
    return _artists(spark, data_dir).dropDuplicates(["mbid"]).select(
        "mbid", F.col("artist_mb").alias("name"),
        (F.lower(trim_blanks("artist_mb")) == F.lower(trim_blanks("artist_lastfm"))).alias("name_agrees"),
        pieces("country_mb", "country_lastfm").alias("countries"),
        F.when((F.size(one) > 0) & (F.size(other) > 0), F.arrays_overlap(one, other)).alias("country_agrees"),
        F.array_sort(F.array_distinct(F.transform(pieces("tags_mb", "tags_lastfm"), lambda t: F.lower(t)))).alias("tags"),
        F.col("listeners_lastfm").alias("listeners"), F.col("scrobbles_lastfm").alias("scrobbles"),
        F.when(F.col("ambiguous_artist") == "TRUE", True).when(F.col("ambiguous_artist") == "FALSE", False)
        .alias("ambiguous"))


def catalogue_column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest listener and play counts."""
    return rel.column_ranges(_artists(spark, data_dir),
                             ["listeners_lastfm", "scrobbles_lastfm"],
                             {"listeners_lastfm": "listeners", "scrobbles_lastfm": "scrobbles"})


def artist_tags_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-empty tag of each artist row, with its position in the list."""
    return tg.explode_tags(_artists(spark, data_dir), TAGS, keep=("mbid", "artist_mb"),
                           with_pos=True)


def artist_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """A handful of catalogue rows."""
    return rel.preview(_artists(spark, data_dir), n)


def csv_file_head_lines(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` lines of every raw file."""
    return rel.head_rows(_lines(spark, data_dir).select("file_name", "line_no", "line"),
                         "file_name", "line_no", n)


def csv_file_tail_lines(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The last ``n`` lines of every raw file (empty lines count)."""
    return rel.tail_rows(_lines(spark, data_dir).select("file_name", "line_no", "line"),
                         "file_name", "line_no", n)


# ---------------------------------------------------------------------------------------
# Expected results of the jobs above, as SQL for DuckDB.

_PIECES = "(SELECT *, unnest(string_split(tags_lastfm, ';')) AS piece FROM artists)"
_NORM = """(SELECT DISTINCT mbid, tag FROM (
  SELECT mbid, lower(regexp_replace(unnest(string_split(tags_lastfm, ';')), '^\\s+|\\s+$', '', 'g')) AS tag
  FROM artists) WHERE tag <> '')"""

LASTFM_TAG_COUNTS_SQL = f"""
SELECT piece AS tag, count(*) AS cnt FROM {_PIECES} WHERE piece <> '' GROUP BY piece"""

LASTFM_TAG_COUNTS_TRIMMED_SQL = f"""
SELECT tag, count(*) AS cnt FROM (
  SELECT regexp_replace(piece, '^\\s+|\\s+$', '', 'g') AS tag FROM {_PIECES})
WHERE tag <> '' GROUP BY tag"""

TOP_LASTFM_TAG_SQL = LASTFM_TAG_COUNTS_SQL + " ORDER BY cnt DESC, tag LIMIT 1"

MAX_SCROBBLE_ARTISTS_SQL = """
SELECT mbid, artist_mb, scrobbles_lastfm FROM artists
WHERE scrobbles_lastfm = (SELECT max(scrobbles_lastfm) FROM artists)"""

CATALOGUE_COLUMN_RANGES_SQL = """
SELECT min(listeners_lastfm) AS listeners_min, max(listeners_lastfm) AS listeners_max,
       min(scrobbles_lastfm) AS scrobbles_min, max(scrobbles_lastfm) AS scrobbles_max
FROM artists"""

ARTIST_TAGS_EXPLODED_SQL = """
SELECT mbid, artist_mb, CAST(pos AS INTEGER) AS pos, p[pos] AS tag FROM (
  SELECT mbid, artist_mb, p, unnest(range(1, len(p) + 1)) AS pos
  FROM (SELECT mbid, artist_mb, string_split(tags_lastfm, ';') AS p FROM artists))
WHERE p[pos] <> ''"""

NORMALIZED_TAG_ARTIST_COUNTS_SQL = f"""
WITH a AS (SELECT DISTINCT mbid, scrobbles_lastfm FROM artists)
SELECT t.tag, count(*) AS n_artists, CAST(coalesce(sum(a.scrobbles_lastfm), 0) AS BIGINT) AS n_scrobbles
FROM {_NORM} t JOIN a USING (mbid) GROUP BY t.tag"""

APPROX_TAG_ARTIST_COUNTS_SQL = f"""
SELECT tag, count(*) AS n_artists FROM {_NORM} GROUP BY tag"""

TAG_PAIR_COUNTS_SQL = f"""
SELECT x.tag AS tag_a, y.tag AS tag_b, count(*) AS n_artists
FROM {_NORM} x JOIN {_NORM} y ON x.mbid = y.mbid AND x.tag < y.tag
GROUP BY x.tag, y.tag HAVING count(*) >= 5"""

TAG_PAIR_LIFT_SQL = f"""
WITH t AS (SELECT * FROM {_NORM}), n AS (SELECT tag, count(*) AS n FROM t GROUP BY tag),
p AS ({TAG_PAIR_COUNTS_SQL}),
l AS (SELECT p.*, n_artists * (SELECT count(DISTINCT mbid) FROM t) / (a.n * b.n) AS lift
      FROM p JOIN n a ON a.tag = tag_a JOIN n b ON b.tag = tag_b)
SELECT *, rank() OVER (ORDER BY lift DESC) AS rank FROM l"""

TOP_ARTISTS_PER_TOP_TAG_SQL = f"""
WITH counts AS (SELECT piece AS tag, count(*) AS cnt FROM {_PIECES} WHERE piece <> '' GROUP BY piece),
top AS (SELECT tag, CAST(row_number() OVER (ORDER BY cnt DESC, tag) AS INTEGER) AS tag_rank
        FROM counts ORDER BY cnt DESC, tag LIMIT 10),
cand AS (SELECT DISTINCT piece AS tag, mbid, artist_mb, scrobbles_lastfm FROM {_PIECES}
         WHERE scrobbles_lastfm IS NOT NULL)
SELECT tag_rank, tag, mbid, artist_mb, scrobbles_lastfm FROM (
  SELECT t.tag_rank, c.*, row_number() OVER (PARTITION BY c.tag
      ORDER BY scrobbles_lastfm DESC, artist_mb, mbid) AS rn
  FROM cand c JOIN top t USING (tag)) WHERE rn = 1"""

_LOAD = """
WITH l AS (SELECT line_id, regexp_replace(line, '\\r$', '') AS s FROM artist_csv_lines),
p AS (SELECT line_id, string_split(s, ',') AS f FROM l WHERE s <> '')
SELECT line_id, nullif(f[1], '') AS mbid, nullif(f[2], '') AS artist_mb,
  nullif(f[3], '') AS artist_lastfm, nullif(f[4], '') AS country_mb,
  nullif(f[5], '') AS country_lastfm, nullif(f[6], '') AS tags_mb, nullif(f[7], '') AS tags_lastfm,
  CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS listeners_lastfm,
  CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS scrobbles_lastfm,
  nullif(f[10], '') AS ambiguous_artist
FROM p"""

ARTIST_CSV_LOAD_SQL = _LOAD

CATALOGUE_DROP_EMPTY_ROWS_SQL = f"""
SELECT * FROM ({_LOAD}) WHERE NOT (mbid IS NULL AND artist_mb IS NULL AND artist_lastfm IS NULL
  AND country_mb IS NULL AND country_lastfm IS NULL AND tags_mb IS NULL AND tags_lastfm IS NULL
  AND listeners_lastfm IS NULL AND scrobbles_lastfm IS NULL AND ambiguous_artist IS NULL)"""

ARTIST_CSV_VALIDATED_LOAD_SQL = """
WITH l AS (SELECT line_id, regexp_replace(line, '\\r$', '') AS s FROM artist_csv_lines),
p AS (SELECT line_id, s, string_split(s, ',') AS f FROM l
      WHERE s <> 'mbid,artist_mb,artist_lastfm,country_mb,country_lastfm,tags_mb,tags_lastfm,listeners_lastfm,scrobbles_lastfm,ambiguous_artist'),
r AS (SELECT *, CASE
    WHEN s = '' THEN 'empty'
    WHEN len(f) <> 10 THEN 'field_count'
    WHEN NOT regexp_full_match(f[1], '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN 'mbid'
    WHEN f[2] = '' THEN 'name'
    WHEN NOT ((f[8] = '' OR (regexp_full_match(f[8], '[0-9]+') AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL))
          AND (f[9] = '' OR (regexp_full_match(f[9], '[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL))) THEN 'count'
  END AS reason FROM p)
SELECT line_id, CASE WHEN reason IS NULL THEN 'loaded' ELSE 'rejected' END AS status, reason,
  CASE WHEN reason IS NULL THEN nullif(f[1], '') END AS mbid,
  CASE WHEN reason IS NULL THEN nullif(f[2], '') END AS artist_mb,
  CASE WHEN reason IS NULL THEN nullif(f[3], '') END AS artist_lastfm,
  CASE WHEN reason IS NULL THEN nullif(f[4], '') END AS country_mb,
  CASE WHEN reason IS NULL THEN nullif(f[5], '') END AS country_lastfm,
  CASE WHEN reason IS NULL THEN nullif(f[6], '') END AS tags_mb,
  CASE WHEN reason IS NULL THEN nullif(f[7], '') END AS tags_lastfm,
  CASE WHEN reason IS NULL THEN TRY_CAST(nullif(f[8], '') AS INTEGER) END AS listeners_lastfm,
  CASE WHEN reason IS NULL THEN TRY_CAST(nullif(f[9], '') AS INTEGER) END AS scrobbles_lastfm,
  CASE WHEN reason IS NULL THEN nullif(f[10], '') END AS ambiguous_artist
FROM r"""

ARTIST_CATALOGUE_APPEND_SQL = "SELECT * FROM artists UNION ALL SELECT * FROM artists"
ARTIST_CATALOGUE_OVERWRITE_SQL = "SELECT * FROM artists"

CSV_FILE_HEAD_LINES_SQL = """
SELECT file_name, line_no, line FROM artist_csv_lines
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) <= 5"""

CSV_FILE_TAIL_LINES_SQL = """
SELECT file_name, line_no, line FROM artist_csv_lines
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no DESC) <= 5"""
