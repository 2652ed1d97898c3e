"""File-stream readers and stream ingestion into idempotent stores.

Each ingestion reads its feed with an explicit schema as a file stream, keeps its progress in a checkpoint and
writes through ``foreachBatch`` into one folder per batch id. Rows that batches share are settled when the store is read.
A batch replayed after a failure therefore rewrites exactly what it wrote before and nothing else, so stopping and restarting neither loses nor doubles rows. Runs use an ``availableNow`` trigger, which processes
everything that has arrived and stops; a scheduler re-runs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronovec.functions.text import days_since, normalize_code
from chronovec.operators.tokens import spread
from chronovec.plans.records import add_batch
from chronovec.sources.posts import POST_SCHEMA, with_parsed_time
from chronovec.sources.visits import VISIT_SCHEMA

POST_ORIGIN = "2009-04-06 00:00:00"
VISIT_ORIGIN = "2015-01-01 00:00:00"
LATENESS = "120 days"
FILES_PER_BATCH = 1000


def watched(spark: SparkSession, path: str) -> str:
    """The path a file stream watches: a folder as it is; a single file through a glob that matches only it.

    A file stream lists a folder or a glob for new files; it refuses a plain file path.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def post_stream(spark: SparkSession, path: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The post export as a stream, columns named by position after the fixed schema."""
    reader = spark.readStream.schema(POST_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(watched(spark, path))


def visit_stream(spark: SparkSession, path: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    reader = spark.readStream.schema(VISIT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(watched(spark, path))


def run_available(stream: DataFrame, checkpoint: str, handler) -> None:
    """Process all input that has arrived through ``handler(batch_df, batch_id)``, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_post_records(spark: SparkSession, source: str, store: str, files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Stream posts from ``source`` into the records store at ``store``; invalid rows go to its quarantine."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The batch is parsed once and kept for both writes; a lost block is recomputed from the batch's files.
        checked = with_parsed_time(spread(batch, ["user_name", "ids"])).persist()
        bad = checked.where(F.col("reason").isNotNull())
        bad.write.mode("overwrite").parquet(f"{store}/quarantine/batch={batch_id}")
        good = checked.where(F.col("reason").isNull()).select(
            F.col("user_name").alias("entity_id"),
            F.col("ids").alias("record_id"),
            "ts",
            F.when(F.col("label") == 4, F.lit(1).cast("bigint")).otherwise(F.col("label")).alias("label"),
            "text",
        )
        add_batch(good, f"{store}/table", batch_id)
        checked.unpersist()

    run_available(post_stream(spark, source, files_per_trigger), f"{store}/checkpoint", handle)


def _deduplicated_visits(spark: SparkSession, source: str, files_per_trigger: int) -> DataFrame:
    """The visit feed with exact repeats dropped within the allowed lateness, codes normalised."""
    # Watermarks need a zoned timestamp; the wall-clock arrival time is read in the session time zone.
    stream = visit_stream(spark, source, files_per_trigger).withColumn("_arrival", F.col("recorded_at").cast("timestamp"))
    stream = stream.withWatermark("_arrival", LATENESS)
    unique = stream.dropDuplicatesWithinWatermark([f.name for f in VISIT_SCHEMA.fields])
    return unique.withColumn("token", normalize_code(F.col("code"))).where(F.col("token").isNotNull())


def ingest_visit_code_rows(spark: SparkSession, source: str, store: str, files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Append the code rows of the feed, one folder per micro-batch. :func:`read_visit_code_counts` counts them."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("token").alias("code"), "visit_id", "seq", "visit_time", "recorded_at")
        rows.write.mode("overwrite").parquet(f"{store}/rows/batch={batch_id}")

    run_available(_deduplicated_visits(spark, source, files_per_trigger), f"{store}/checkpoint", handle)


def read_visit_code_counts(spark: SparkSession, store: str) -> DataFrame:
    """Each code's places and visits, when it was first seen and last recorded. A place counts once."""
    seen = [F.min("visit_time").alias("first_seen"), F.max("recorded_at").alias("last_recorded")]
    places = spark.read.parquet(f"{store}/rows").groupBy("code", "visit_id", "seq").agg(*seen)
    totals = [F.min("first_seen").alias("first_seen"), F.max("last_recorded").alias("last_recorded")]
    visits = places.groupBy("code", "visit_id").agg(F.count(F.lit(1)).alias("n"), *totals)
    return visits.groupBy("code").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_visits"), *totals)


def ingest_visit_tokens(spark: SparkSession, source: str, store: str, files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Append normalised code tokens of the feed to the token table, one folder per micro-batch.

    A batch that is run again replaces its folder.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            F.col("patient_key").alias("entity_id"),
            F.col("visit_id").alias("record_id"),
            F.col("seq").alias("pos"),
            days_since(F.lit(VISIT_ORIGIN).cast("timestamp_ntz"), F.col("visit_time")).alias("time"),
            F.col("outcome").alias("label"),
            "token",
        )
        out.write.mode("overwrite").parquet(f"{store}/tokens/batch={batch_id}")

    run_available(_deduplicated_visits(spark, source, files_per_trigger), f"{store}/checkpoint", handle)


def read_visit_tokens(spark: SparkSession, store: str) -> DataFrame:
    """The appended tokens. Different rows that claim one place in a visit all stay."""
    return spark.read.parquet(f"{store}/tokens").select("entity_id", "record_id", "pos", "time", "label", "token")


def ingest_post_token_counts(spark: SparkSession, source: str, vocab: DataFrame, store: str) -> None:
    """Running word-piece counts over the post stream; each batch rewrites the complete, vocabulary-sized counts."""
    from chronovec.functions.text import clean_text
    from chronovec.operators.tokens import tokenize_word_pieces

    checked = with_parsed_time(post_stream(spark, source)).where(F.col("reason").isNull())
    src = checked.select(clean_text(F.col("text"), "strip").alias("_clean"))
    ids = tokenize_word_pieces(src, vocab, text_col="_clean")
    counts = ids.select(F.explode("token_ids").alias("token_id")).groupBy("token_id").agg(F.count(F.lit(1)).alias("count"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{store}/counts")

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{store}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
