"""Structured Streaming jobs: posts and visit codes read as unbounded feeds into their stores.

The ingestion itself lives in :mod:`chronovec.streaming.ingest`; these jobs point it at a data folder, run it
once over everything that has arrived and return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronovec.plans.records import read_merged
from chronovec.session import new_work_dir, path_exists
from chronovec.streaming.ingest import (
    POST_ORIGIN,
    ingest_post_records,
    ingest_post_token_counts,
    ingest_visit_code_rows,
    ingest_visit_tokens,
    read_visit_code_counts,
    read_visit_tokens,
)

def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_post_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts ingested as a stream into the records table keyed by author and post id."""
    store = new_work_dir(spark, "post-record-stream")
    ingest_post_records(spark, _table_path(data_dir, "raw_posts"), store)
    return read_merged(spark, f"{store}/table", POST_ORIGIN)


STREAM_POST_RECORDS_SQL = r"""
WITH parsed AS (
  SELECT user_name AS entity_id, ids AS record_id,
         CASE WHEN label = 4 THEN 1 ELSE label END AS label, text,
         CASE WHEN regexp_full_match(regexp_replace(date, 'PDT ', ''),
                '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [0-9]{4}')
              THEN try_strptime(regexp_replace(date, 'PDT ', ''), '%a %b %d %H:%M:%S %Y') END AS ts
  FROM raw_posts),
r AS (SELECT DISTINCT entity_id, record_id,
             CAST(epoch(ts) - epoch(TIMESTAMP '2009-04-06 00:00:00') AS DOUBLE) / 86400.0 AS time, label, text
      FROM parsed WHERE text IS NOT NULL AND ts IS NOT NULL AND record_id IS NOT NULL AND entity_id IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY entity_id, record_id ORDER BY time, label NULLS FIRST, text) AS k FROM r)
SELECT entity_id, record_id, min(time) AS time, max(CASE WHEN k = 1 THEN label END) AS label,
       string_agg(text, ' ' ORDER BY k) AS text, count(*) AS n_rows
FROM o GROUP BY entity_id, record_id
"""


def stream_visit_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running occurrence counts per normalised code over the visit feed."""
    store = new_work_dir(spark, "visit-count-stream")
    ingest_visit_code_rows(spark, _table_path(data_dir, "visit_codes"), store)
    return read_visit_code_counts(spark, store)


STREAM_VISIT_CODE_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM visit_codes),
k AS (SELECT lower(trim(code)) AS code, visit_id, seq, visit_time, recorded_at FROM r WHERE code IS NOT NULL AND trim(code) <> '')
SELECT code, count(DISTINCT (visit_id, seq)) AS n, count(DISTINCT visit_id) AS n_visits,
       min(visit_time) AS first_seen, max(recorded_at) AS last_recorded
FROM k GROUP BY code
"""


def stream_visit_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised visit code tokens appended from the feed, repeats dropped."""
    store = new_work_dir(spark, "visit-token-stream")
    ingest_visit_tokens(spark, _table_path(data_dir, "visit_codes"), store)
    if not path_exists(spark, f"{store}/tokens"):
        return spark.createDataFrame([], "entity_id string, record_id bigint, pos int, time double, label bigint, token string")
    return read_visit_tokens(spark, store)


STREAM_VISIT_TOKENS_SQL = """
WITH r AS (SELECT DISTINCT * FROM visit_codes)
SELECT patient_key AS entity_id, visit_id AS record_id, seq AS pos,
       CAST(date_sub('second', TIMESTAMP '2015-01-01 00:00:00', visit_time) AS DOUBLE) / 86400.0 AS time,
       outcome AS label, lower(trim(code)) AS token
FROM r WHERE code IS NOT NULL AND trim(code) <> ''
"""


def stream_post_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-piece occurrence counts maintained over posts read as a stream."""
    store = new_work_dir(spark, "post-count-stream")
    vocab = spark.read.parquet(_table_path(data_dir, "word_pieces"))
    ingest_post_token_counts(spark, _table_path(data_dir, "raw_posts"), vocab, store)
    return spark.read.parquet(f"{store}/counts")
