"""Streaming jobs over files that arrive over time.

Every job keeps its progress in a checkpoint folder: a stop and a restart with the same
checkpoint resume after the last committed micro-batch, so no file is processed twice.
Running totals live in Spark's state store, inside that folder, and are read from there: no second
copy or change log exists that could grow or fall behind, and a replayed batch counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stimmung.functions.calendar import harvest_file_fields
from stimmung.operators import places as P
from stimmung.plans.extract import project_source
from stimmung.sources.count_files import parse_count_lines
from stimmung.sources.harvest_files import ANY_AGE, stream_harvest

INGEST_COLUMNS = ["month_num", "day", "file_part", "id", "source_location", "lang", "main", "sentiment"]
COUNTED_LANGS = ("en", "fr", "de")
COUNT_LINE_SCHEMA = "file_name string, line_no int, line string"


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest_new_files(spark: SparkSession, landing: str, out: str, checkpoint: str, source: str = "twitter",
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every new harvest file below ``landing`` to the dataset at ``out``, partitioned by
    month (the month in the file name). Runs until all files present have been processed."""
    rows = project_source(stream_harvest(spark, landing, source, max_files_per_trigger), source)
    q = (rows.select(*INGEST_COLUMNS).writeStream.format("parquet")
         .option("checkpointLocation", checkpoint).partitionBy("month_num")
         .trigger(availableNow=True).start(out))
    _run(q)
    return q


def _keep_totals(totals: DataFrame, checkpoint: str) -> StreamingQuery:
    """Bring ``totals``, an aggregation of a stream, up to date with all files present."""
    q = (totals.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    _run(q)
    return q


def stored_totals(spark: SparkSession, checkpoint: str, name: str) -> DataFrame:
    """The groups of a running aggregation after its last finished batch: the grouping columns and the
    only aggregate, as ``name``."""
    state = spark.read.format("statestore").load(checkpoint)
    (value,) = state.schema["value"].dataType.fieldNames()
    return state.select("key.*", F.col("value")[value].alias(name))


def streaming_given_counts(spark: SparkSession, landing: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running supplied-label counts per language, month, raw location and raw label."""
    rows = stream_harvest(spark, landing, "twitter", max_files_per_trigger)
    f = harvest_file_fields("file_name")
    t = rows.select(F.col("_source.lang").alias("lang"), f["month_num"].alias("month_num"),
                    F.col("_source.source_location").alias("source_location"),
                    F.col("_source.sentiment").alias("sentiment"))
    return _keep_totals(t.where(F.col("lang").isin(*COUNTED_LANGS)).groupBy(
        "lang", "month_num", "source_location", "sentiment").agg(F.count("*").alias("count")), checkpoint)


def read_given_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    return stored_totals(spark, checkpoint, "count").select(
        "lang", F.col("month_num").cast("int"), "source_location", "sentiment", "count")


def track_posts(spark: SparkSession, landing: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Remember each positive or negative post with a location once, with the earliest month of its deliveries.

    Rows with the same id and the same content are deliveries of one post. The state holds a digest of both,
    so a post delivered again, in a later or an earlier file, is recognised for as long as the checkpoint lives."""
    rows = stream_harvest(spark, landing, "twitter", max_files_per_trigger)
    content = F.to_json(F.struct("_id", "_source"), {"ignoreNullFields": "false"})
    t = rows.select(F.unhex(F.sha2(content, 256)).alias("post"), F.col("_source.lang").alias("lang"),
                    F.col("_source.source_location").alias("source_location"), F.col("_source.sentiment").alias("sentiment"),
                    harvest_file_fields("file_name")["month_num"].cast("int").alias("month_num"))
    used = P.keep_polar(t.where(F.col("lang").isin(*COUNTED_LANGS) & F.col("source_location").isNotNull()))
    return _keep_totals(used.groupBy("post", "source_location", "sentiment").agg(F.min("month_num").alias("month_num")),
                        checkpoint)


def live_city_map(spark: SparkSession, checkpoint: str, aliases: DataFrame, coords: DataFrame) -> DataFrame:
    """The monthly city map of all posts tracked so far: positive and negative posts per Swiss city, each post in
    the month of its earliest delivery."""
    posts = stored_totals(spark, checkpoint, "month_num").groupBy("month_num", "source_location", "sentiment").agg(
        F.count("*").alias("count"))
    cleaned = P.clean_city_counts(posts, P.alias_table(aliases))
    sums = cleaned.groupBy("month_num", "city").agg(*[
        F.sum(F.when(F.col("sentiment") == x.upper(), F.col("count")).otherwise(0)).alias(x) for x in ("positive", "negative")])
    shared = sums.withColumn("positive_share", F.col("positive") / (F.col("positive") + F.col("negative")))
    return P.attach_coordinates(shared, coords.select("city", "latitude", "longitude")).select(
        "month_num", "city", "positive", "negative", "positive_share", "latitude", "longitude")


def stream_count_lines(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count-file lines arriving as files of ``(file_name, line_no, line)`` JSON records."""
    reader = spark.readStream.schema(COUNT_LINE_SCHEMA).options(recursiveFileLookup="true", maxFileAge=ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(landing)


def streaming_city_month_sentiment(spark: SparkSession, landing: str, aliases: DataFrame, checkpoint: str,
                                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running POSITIVE and NEGATIVE sums per city, month and language from arriving count
    files (model counts of every language, supplied counts of English)."""
    counts = parse_count_lines(stream_count_lines(spark, landing, max_files_per_trigger))
    counts = counts.where((F.col("method") == "bayes") | ((F.col("method") == "given") & (F.col("lang") == "en")))
    cleaned = P.clean_city_counts(counts, P.alias_list(aliases))
    return _keep_totals(cleaned.groupBy("city", "month_num", "month", "lang", "sentiment").agg(
        F.sum("count").alias("count")), checkpoint)


def read_city_month_sentiment(spark: SparkSession, checkpoint: str, coords: DataFrame) -> DataFrame:
    """The current winner of each city, month and language, with its Swiss coordinates."""
    winners = P.polar_winner(stored_totals(spark, checkpoint, "count"), ["city", "month", "month_num", "lang"])
    return P.attach_coordinates(winners, coords.select("city", "latitude", "longitude")).select(
        "city", "month", F.col("month_num").cast("int"), "lang", "sentiment", "count", "latitude", "longitude")
