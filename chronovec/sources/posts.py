"""The post export: a headerless six-column table of labelled, timestamped posts.

Columns are positional: label, ids, date, flag, user_name, text. ``records`` is the cleaned form keyed by author
(``entity_id``) and post id (``record_id``), with the post time in days since the earliest post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronovec.functions.text import days_since, parse_event_time, recode_label
from chronovec.sources.quoted_lines import quoted_records

POST_SCHEMA = T.StructType(
    [
        T.StructField("label", T.LongType()),
        T.StructField("ids", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("flag", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)


# Read-side stand-in for a quoted empty field, which no real field holds. The reader turns an unquoted empty
# field into null and a quoted one into this marker, which is then mapped back to the empty string.
EMPTY_MARKER = "\u0000"


def by_position(df: DataFrame, schema: T.StructType = POST_SCHEMA) -> DataFrame:
    """Name and type the first columns of ``df`` by position after ``schema``."""
    if len(df.columns) < len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, found {len(df.columns)}")
    return df.select(
        *[F.col(f"`{src}`").cast(field.dataType).alias(field.name) for src, field in zip(df.columns, schema.fields)]
    )


def read_post_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a post export stored as Parquet, naming its columns by position."""
    return by_position(spark.read.parquet(path))


CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": EMPTY_MARKER,
}


def _unmark_empty(df: DataFrame) -> DataFrame:
    """Turn the marker of quoted empty fields back into the empty string."""
    strings = [f.name for f in POST_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
    return df.select(
        *[F.when(F.col(c) == F.lit(EMPTY_MARKER), F.lit("")).otherwise(F.col(c)).alias(c) if c in strings else F.col(c)
          for c in df.columns]
    )


def read_post_csv(spark: SparkSession, path: str, encoding: str = "UTF-8", multi_line: bool = True) -> DataFrame:
    """Read a headerless, fully quoted post export.

    A quote inside a field is doubled, so the escape character is the quote itself: the default backslash escape
    would corrupt a field ending in a backslash. Records may span lines, for which each file is read by one task;
    :func:`read_large_post_csv` spreads a file over many. A malformed row, such as a non-integer label, fails the read
    instead of turning into nulls.
    """
    reader = spark.read.schema(POST_SCHEMA).options(**CSV_OPTIONS)
    reader = reader.option("header", "false").option("multiLine", str(multi_line).lower()).option("encoding", encoding)
    return _unmark_empty(reader.csv(path))


def read_large_post_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """The rows of :func:`read_post_csv`, each file read by many tasks even where records span lines."""
    records = quoted_records(spark, path, encoding)
    parsed = records.select(F.from_csv("record", F.lit(POST_SCHEMA.toDDL()), CSV_OPTIONS).alias("post"))
    return _unmark_empty(parsed.select("post.*"))


def csv_field(col) -> "F.Column":
    """One CSV field: the value in double quotes with inner quotes doubled; null as an empty unquoted field."""
    text = F.col(col).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(F.col(col).isNull(), F.lit("")).otherwise(quoted)


def write_post_csv(df: DataFrame, path: str) -> None:
    """Write posts in the export's CSV layout: no header, every value quoted, null as an empty unquoted field.

    Lines are assembled with column expressions and written as UTF-8 text, which gives exact control of how a
    null differs from an empty string.
    """
    line = F.concat_ws(",", *[csv_field(f.name) for f in POST_SCHEMA.fields])
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def project_records(raw: DataFrame) -> DataFrame:
    """Canonical record columns; flag is dropped and the raw date kept as text."""
    return raw.select(
        F.col("user_name").alias("entity_id"),
        F.col("ids").alias("record_id"),
        F.col("date").alias("raw_date"),
        F.col("label"),
        F.col("text"),
    )


def with_parsed_time(raw: DataFrame, zone_literal: str = "PDT ") -> DataFrame:
    """Add ``ts`` and a ``reason`` that is null for a usable row."""
    ts = parse_event_time(F.col("date"), zone_literal)
    return raw.withColumn("ts", ts).withColumn(
        "reason",
        F.when(F.col("user_name").isNull(), F.lit("null_entity"))
        .when(F.col("ids").isNull(), F.lit("null_record_id"))
        .when(F.col("text").isNull(), F.lit("null_text"))
        .when(F.col("ts").isNull(), F.lit("bad_date")),
    )


def read_records(
    raw: DataFrame,
    quarantine_path: str | None = None,
    origin: str | None = None,
    zone_literal: str = "PDT ",
    require_rows: bool = True,
) -> DataFrame:
    """Validated records: ``entity_id, record_id, ts, time, label, text``.

    Rows with a null author, id or text, or a date that does not parse, are written with their reason to
    ``quarantine_path`` when one is given. ``time`` counts whole seconds from ``origin`` (a timestamp literal) or, by
    default, from the earliest valid post, in days. Repeated rows stay.
    """
    from chronovec.operators.tokens import spread
    from chronovec.session import materialize, new_work_dir

    # The parsed and checked rows are written once: the quarantine, the emptiness check, the time origin and the
    # records all read that table instead of parsing every date again.
    checked = with_parsed_time(spread(raw, ["user_name", "ids"]), zone_literal)
    checked = materialize(checked, new_work_dir(raw.sparkSession, "checked-posts"))
    if quarantine_path is not None:
        checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    valid = checked.where(F.col("reason").isNull()).select(
        F.col("user_name").alias("entity_id"),
        F.col("ids").alias("record_id"),
        "ts",
        recode_label(F.col("label")).alias("label"),
        "text",
    )
    if require_rows and valid.limit(1).count() == 0:
        raise ValueError("no valid post records")
    if origin is not None:
        t0 = F.lit(origin).cast("timestamp_ntz")
        out = valid.withColumn("time", days_since(t0, F.col("ts")))
    else:
        t0 = valid.agg(F.min("ts")).scalar()
        out = valid.withColumn("time", days_since(t0, F.col("ts")))
    return out.select("entity_id", "record_id", "ts", "time", "label", "text")
