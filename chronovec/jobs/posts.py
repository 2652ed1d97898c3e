"""Jobs over the post export: reading and cleaning records, tokenizing, weighting, timelines, splits and batches.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the Parquet tables ``raw_posts`` and ``word_pieces``,
and returns a DataFrame. Jobs whose output is a stored table write it under the session's shared checkpoint
folder and return the stored rows. Where a job's result can be stated in plain SQL over the input tables, the
SQL sits beside it as a constant named after what it computes; the tests compare the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronovec.functions.text import clean_text, parse_event_time, recode_label, words
from chronovec.operators import sequences as seq_ops
from chronovec.operators import split as split_ops
from chronovec.operators import tokens as tok_ops
from chronovec.plans.posts import (
    POST_COLUMNS,
    TOKEN_COLUMNS,
    post_token_events,
    prepare_post_splits,
    tokenize_records,
    weighted_tokens,
)
from chronovec.plans.split_store import SplitStore
from chronovec.session import materialize, new_work_dir
from chronovec.sources import posts as post_src
from chronovec.sources.splits import concat_splits, read_split
from chronovec.sources.tables import read_table


log = logging.getLogger(__name__)


def raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_src.by_position(read_table(spark, data_dir, "raw_posts"))


def word_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_pieces")


def post_records(spark: SparkSession, data_dir: str, quarantine: bool = False) -> DataFrame:
    q = f"{new_work_dir(spark, 'post-quarantine')}" if quarantine else None
    return post_src.read_records(raw_posts(spark, data_dir), quarantine_path=q)


def tokenized_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid posts with their token ids, written once under the shared folder and read back."""
    work = new_work_dir(spark, "posts")
    records = post_src.read_records(raw_posts(spark, data_dir), quarantine_path=f"{work}/quarantine")
    return materialize(tokenize_records(records, word_pieces(spark, data_dir)).select(*POST_COLUMNS), f"{work}/posts")


def post_tokens(spark: SparkSession, data_dir: str, stored: bool = True) -> DataFrame:
    """The weighted token table, written once under the shared folder and read back.

    A job that reads it only once can do without: unless ``stored``, the rows come from the tokenized posts and those of one
    post are still together.
    """
    tokens = weighted_tokens(tokenized_posts(spark, data_dir))
    return materialize(tokens, new_work_dir(spark, "post-tokens")) if stored else tokens


# --- records ---------------------------------------------------------------------------------------------------


def read_post_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records with time in days since the earliest valid post; invalid rows go to a quarantine table."""
    return post_records(spark, data_dir, quarantine=True)


# Valid export rows: text, author and id present and the date parsing once the first 'PDT ' is deleted.
READ_POST_RECORDS_SQL = r"""
WITH parsed AS (
  SELECT user_name AS entity_id, ids AS record_id,
         CASE WHEN label = 4 THEN 1 ELSE label END AS label, text,
         CASE WHEN regexp_full_match(regexp_replace(date, 'PDT ', ''),
                '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [0-9]{4}')
              THEN try_strptime(regexp_replace(date, 'PDT ', ''), '%a %b %d %H:%M:%S %Y') END AS ts
  FROM raw_posts
), valid AS (
  SELECT * FROM parsed WHERE text IS NOT NULL AND ts IS NOT NULL AND record_id IS NOT NULL AND entity_id IS NOT NULL
)
SELECT entity_id, record_id, ts,
       CAST(epoch(ts) - (SELECT min(epoch(ts)) FROM valid) AS DOUBLE) / 86400.0 AS time,
       label, text
FROM valid
"""


def project_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical record columns, every input row kept as it is."""
    return post_src.project_records(raw_posts(spark, data_dir))


PROJECT_RECORDS_SQL = """
SELECT user_name AS entity_id, ids AS record_id, date AS raw_date, label, text FROM raw_posts
"""


def clean_text_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the characters ``@ ( \\ w + )`` from both ends of each text, as the export cleaner does."""
    raw = raw_posts(spark, data_dir)
    return raw.select(F.col("ids").alias("record_id"), "text", clean_text(F.col("text"), "strip").alias("clean"))


CLEAN_TEXT_STRIP_SQL = r"""
SELECT ids AS record_id, text,
       regexp_replace(regexp_replace(text, '^[@(\\w+)]+', ''), '[@(\\w+)]+$', '') AS clean
FROM raw_posts
"""


def clean_text_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete every ``@handle`` from each text."""
    raw = raw_posts(spark, data_dir)
    return raw.select(F.col("ids").alias("record_id"), "text", clean_text(F.col("text"), "mentions").alias("clean"))


CLEAN_TEXT_MENTIONS_SQL = r"""
SELECT ids AS record_id, text, regexp_replace(text, '@[A-Za-z0-9_]+', '', 'g') AS clean FROM raw_posts
"""


def recode_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw label and recoded label (4 becomes 1) per row."""
    raw = raw_posts(spark, data_dir)
    return raw.select(F.col("ids").alias("record_id"), F.col("label").alias("raw_label"), recode_label("label").alias("label"))


RECODE_LABEL_SQL = """
SELECT ids AS record_id, label AS raw_label, CASE WHEN label = 4 THEN 1 ELSE label END AS label FROM raw_posts
"""


def parse_post_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed wall-clock time per row and whether it parsed; the number of failures is logged."""
    log.warning("%d posts have a date that can't be parsed", unparseable_dates(spark, data_dir))
    return _parsed_times(spark, data_dir)


def _parsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_posts(spark, data_dir)
    out = raw.select(F.col("ids").alias("record_id"), "date", parse_event_time(F.col("date")).alias("ts"))
    return out.withColumn("ok", F.col("ts").isNotNull())


PARSE_POST_TIME_SQL = r"""
SELECT ids AS record_id, date, ts, ts IS NOT NULL AS ok FROM (
  SELECT ids, date,
         CASE WHEN regexp_full_match(regexp_replace(date, 'PDT ', ''),
                '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [0-9]{4}')
              THEN try_strptime(regexp_replace(date, 'PDT ', ''), '%a %b %d %H:%M:%S %Y') END AS ts
  FROM raw_posts)
"""


def unparseable_dates(spark: SparkSession, data_dir: str) -> int:
    """The count of export rows whose date does not parse."""
    return _parsed_times(spark, data_dir).where(~F.col("ok")).count()


def elapsed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fractional days since the earliest valid post, per row with a valid date."""
    parsed = materialize(_parsed_times(spark, data_dir), new_work_dir(spark, "post-times")).where(F.col("ok"))
    t0 = parsed.agg(F.min("ts")).scalar()
    return parsed.select("record_id", "ts", (F.timestamp_diff("SECOND", t0, F.col("ts")).cast("double") / 86400.0).alias("time"))


ELAPSED_DAYS_SQL = f"""
WITH p AS ({PARSE_POST_TIME_SQL}), v AS (SELECT * FROM p WHERE ok)
SELECT record_id, ts, CAST(epoch(ts) - (SELECT min(epoch(ts)) FROM v) AS DOUBLE) / 86400.0 AS time FROM v
"""


def dev_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 valid records in key order: a repeatable slice for a dev run."""
    recs = post_records(spark, data_dir)
    return seq_ops.dev_limit(recs, 100).select("entity_id", "record_id", "time", "label", "text")


DEV_LIMIT_SQL = f"""
SELECT entity_id, record_id, time, label, text FROM ({READ_POST_RECORDS_SQL})
ORDER BY record_id, entity_id, time, text LIMIT 100
"""


def read_post_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as headerless quoted CSV, then read it back with the fixed schema.

    The round trip proves that quotes, trailing backslashes, newlines and non-ASCII text survive. Each file is read by
    many tasks.
    """
    path = new_work_dir(spark, "post-csv")
    post_src.write_post_csv(raw_posts(spark, data_dir), path)
    return post_src.read_large_post_csv(spark, path)


READ_POST_CSV_EXPORT_SQL = "SELECT label, ids, date, flag, user_name, text FROM raw_posts"


def upsert_post_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export into a records table keyed by author and post id, stored under the shared folder."""
    from chronovec.plans.records import merge_records

    path = new_work_dir(spark, "post-records")
    return merge_records(spark, post_records(spark, data_dir), path)


UPSERT_POST_RECORDS_SQL = f"""
WITH r AS (SELECT DISTINCT entity_id, record_id, time, label, text FROM ({READ_POST_RECORDS_SQL})),
o AS (SELECT *, row_number() OVER (PARTITION BY entity_id, record_id ORDER BY time, label NULLS FIRST, text) AS k FROM r)
SELECT entity_id, record_id, min(time) AS time,
       max(CASE WHEN k = 1 THEN label END) AS label,
       string_agg(text, ' ' ORDER BY k) AS text,
       count(*) AS n_rows
FROM o GROUP BY entity_id, record_id
"""


# --- tokens ----------------------------------------------------------------------------------------------------


def tokenize_word_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-piece ids of each stripped text, wrapped in ``[CLS]``/``[SEP]``."""
    raw = raw_posts(spark, data_dir).where(F.col("text").isNotNull())
    src = raw.select(F.col("user_name").alias("entity_id"), F.col("ids").alias("record_id"),
                     clean_text(F.col("text"), "strip").alias("_clean"))
    out = tok_ops.tokenize_word_pieces(src, word_pieces(spark, data_dir), text_col="_clean")
    return out.select("entity_id", "record_id", "token_ids", F.size("token_ids").alias("length"))


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-mode ids: lower-cased letter and digit runs looked up exactly in the vocabulary."""
    raw = raw_posts(spark, data_dir).where(F.col("text").isNotNull())
    src = raw.select(F.col("user_name").alias("entity_id"), F.col("ids").alias("record_id"), "text")
    out = tok_ops.tokenize_words(src, word_pieces(spark, data_dir))
    return out.select("entity_id", "record_id", "token_ids", F.size("token_ids").alias("length"))


TOKENIZE_WORDS_SQL = r"""
WITH r AS (SELECT row_number() OVER () AS rid, user_name AS entity_id, ids AS record_id, text FROM raw_posts WHERE text IS NOT NULL),
w AS (SELECT rid, generate_subscripts(ws, 1) AS i, unnest(ws) AS word
      FROM (SELECT rid, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS ws FROM r)),
m AS (SELECT w.rid, w.i, coalesce(p.token_id, 1) AS token_id FROM w LEFT JOIN word_pieces p ON p.token = w.word)
SELECT r.entity_id, r.record_id,
       list_concat([2::BIGINT], coalesce((SELECT list(token_id ORDER BY i) FROM m WHERE m.rid = r.rid), []::BIGINT[]), [3::BIGINT]) AS token_ids,
       CAST(len(list_concat([2::BIGINT], coalesce((SELECT list(token_id ORDER BY i) FROM m WHERE m.rid = r.rid), []::BIGINT[]), [3::BIGINT])) AS INTEGER) AS length
FROM r
"""


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence of the valid records, numbered within each author and post id."""
    return post_token_events(raw_posts(spark, data_dir), word_pieces(spark, data_dir))


def build_word_vocabulary(spark: SparkSession, data_dir: str, max_size: int = 30000) -> DataFrame:
    """A capped word vocabulary from all post texts, the five special tokens first."""
    raw = raw_posts(spark, data_dir).where(F.col("text").isNotNull())
    w = raw.select(F.explode(words(F.col("text"))).alias("word"))
    return tok_ops.build_vocabulary(w, "word", max_size)


BUILD_WORD_VOCABULARY_SQL = r"""
WITH w AS (SELECT unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS word FROM raw_posts WHERE text IS NOT NULL),
c AS (SELECT word, count(*) AS cnt FROM w WHERE word NOT IN ('[PAD]', '[UNK]', '[CLS]', '[SEP]', '[MASK]') GROUP BY word),
r AS (SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word COLLATE "binary") AS rk FROM c)
SELECT * FROM (
  SELECT 0::BIGINT AS token_id, '[PAD]' AS token, true AS is_special, NULL::BIGINT AS count
  UNION ALL SELECT 1, '[UNK]', true, NULL UNION ALL SELECT 2, '[CLS]', true, NULL
  UNION ALL SELECT 3, '[SEP]', true, NULL UNION ALL SELECT 4, '[MASK]', true, NULL
  UNION ALL SELECT (rk + 4)::BIGINT, word, false, cnt FROM r WHERE rk <= 30000 - 5)
"""


def prepare_post_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted token table of all valid posts, stored under the shared folder."""
    return post_tokens(spark, data_dir)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token id over the whole token table."""
    return tok_ops.token_counts(post_tokens(spark, data_dir))


def inverse_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """One over the corpus count of each occurrence's token."""
    events = post_token_events(raw_posts(spark, data_dir), word_pieces(spark, data_dir))
    events = materialize(events, new_work_dir(spark, "post-events"))
    return tok_ops.inverse_frequency(events).select("entity_id", "record_id", "pos", "token_id", "inv_freq")


def entity_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ordered timeline per author."""
    return seq_ops.entity_timelines(post_tokens(spark, data_dir, stored=False))


def labeled_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ordered token sequence and first label per author and post id."""
    return seq_ops.labeled_sequences(post_tokens(spark, data_dir, stored=False))


def sort_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token table ranked by author, time, post id and position."""
    return seq_ops.sort_events(post_tokens(spark, data_dir, stored=False))


def split_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid author's split, with exact sizes."""
    recs = post_records(spark, data_dir)
    return split_ops.split_by_entity(recs, 0.8, 42)


def _stored_splits(spark: SparkSession, data_dir: str) -> str:
    path = new_work_dir(spark, "post-splits")
    posts = tokenized_posts(spark, data_dir)
    posts = posts.withColumn("split", split_ops.split_column(posts, 0.8, 42))
    prepare_post_splits(weighted_tokens(posts, keep=("split",)), path, regenerate=True)
    return path


def prepare_post_splits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token table with each author's split, stored partitioned by split."""
    path = _stored_splits(spark, data_dir)
    return spark.read.parquet(path).select(*TOKEN_COLUMNS, "split")


def read_stored_splits(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """One stored split, read with partition pruning."""
    path = _stored_splits(spark, data_dir)
    return read_split(spark, path, split).select(*TOKEN_COLUMNS, "split")


def extend_post_splits(spark: SparkSession, data_dir: str, cutoff: str = "2009-05-01 00:00:00") -> DataFrame:
    """Store the posts from before ``cutoff`` by split, then add the others as a second delivery; known authors stay put."""
    records = post_records(spark, data_dir, quarantine=True)
    store = SplitStore(spark, new_work_dir(spark, "growing-splits"))
    before = F.col("ts") < F.lit(cutoff).cast("timestamp_ntz")
    for delivery in (records.where(before), records.where(~before)):
        store.add(delivery, word_pieces(spark, data_dir))
    return store.read()


def concat_splits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three stored splits unioned back into one table."""
    path = _stored_splits(spark, data_dir)
    parts = [read_split(spark, path, s).select(*TOKEN_COLUMNS, "split") for s in split_ops.SPLITS]
    return concat_splits(*parts)


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled sequences numbered into batches of 512 in key order."""
    seqs = seq_ops.labeled_sequences(post_tokens(spark, data_dir, stored=False))
    return seq_ops.assign_batches(seqs, 512).select("entity_id", "record_id", "rank", "batch_id")


def pad_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch's sequences right-padded with id 0 to the batch's longest."""
    seqs = seq_ops.labeled_sequences(post_tokens(spark, data_dir, stored=False))
    batched = seq_ops.assign_batches(seqs, 512)
    return seq_ops.pad_sequences(batched).select("entity_id", "record_id", "batch_id", "padded", "length", "label_f")
