"""Jobs over the raw harvest tables: supplied-label counts and exploration profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stimmung.functions.calendar import month_name
from stimmung.operators import counting as C
from stimmung.operators import places as P
from stimmung.operators import profiling as PR
from stimmung.operators import sketches as SK
from stimmung.plans.extract import project_source
from stimmung.schemas import EXTRACT_FIELDS, LOCATION_COUNT, MESSAGE
from stimmung.session import cut_lineage, scratch_path
from stimmung.sources import sinks
from stimmung.sources.tables import SOURCES, country_aliases, harvest, read_table, tweets, with_file_dates

COUNTED_LANGS = ("en", "fr", "de")
DAY_COUNTS = ("positive", "negative")
# Harvest files name no year; February has 29 days.
LEAP_YEAR = 2020


def given_counts_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per language, month, raw location and raw supplied label."""
    t = C.filter_language(tweets(spark, tables_dir), COUNTED_LANGS)
    return C.count_location_sentiment(t).select(
        "lang", F.col("month_num").cast("int"), "month", "source_location", "sentiment", "count")


def given_sentiment_counts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Supplied-label counts per language and month, written as one quoted count file per
    language and month (null written as ``None``) and returned as read back."""
    counts = given_counts_frame(spark, tables_dir)
    path = out or scratch_path(spark, "given-counts")
    sinks.write_quoted_csv(counts.drop("month"), path, partition_by=("lang", "month_num"), single_file=True)
    back = sinks.read_quoted_csv(spark, path, LOCATION_COUNT)
    return back.select("lang", F.col("month_num").cast("int"), month_name("month_num").alias("month"),
                       "source_location", "sentiment", "count")


def daily_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per language, day, raw location and raw label; summing over days gives the
    monthly counts."""
    t = C.filter_language(tweets(spark, tables_dir), COUNTED_LANGS)
    return C.count_location_sentiment(t, ("lang", "month_num", "day")).select(
        "lang", F.col("month_num").cast("int"), "day", "source_location", "sentiment", "count")


def _harvests(spark: SparkSession, tables_dir: str, sources=SOURCES) -> list[DataFrame]:
    return [harvest(spark, tables_dir, s) for s in sources]


def _union_common(frames: list[DataFrame], cols) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [f.select(*cols) for f in frames])


def source_sentiment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplied labels per source, language and month, with the positive share of polar labels."""
    cols = ["source", F.col("_source.lang").alias("lang"), F.col("_source.sentiment").alias("sentiment"), "file_name"]
    df = with_file_dates(_union_common(_harvests(spark, tables_dir), cols)).where(F.col("lang").isNotNull())
    s = F.col("sentiment")
    agg = df.groupBy("source", "lang", "month_num").agg(
        F.count("*").alias("rows"),
        F.count_if(s == "POSITIVE").alias("positive"),
        F.count_if(s == "NEGATIVE").alias("negative"),
        F.count_if(s == "NEUTRAL").alias("neutral"),
    )
    share = F.try_divide(F.col("positive").cast("double"), (F.col("positive") + F.col("negative")).cast("double"))
    return agg.select("source", "lang", F.col("month_num").cast("int"), "rows", "positive", "negative", "neutral",
                      share.alias("positive_share"))


def tag_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag occurrences and posts per source for Instagram and news. Each distinct tag of a post
    is exploded once and carries its multiplicity, so no row identity is needed."""
    frames = _harvests(spark, tables_dir, ("instagram", "news"))
    df = _union_common(frames, ["source", F.col("_source.tags").alias("tags")])
    tags = F.filter("tags", lambda t: t.isNotNull())
    per_post = df.select("source", tags.alias("tags")).where(F.col("tags").isNotNull()).select(
        "source", "tags", F.explode(F.array_distinct("tags")).alias("tag"))
    per_post = per_post.withColumn("occ", F.size(F.filter("tags", lambda t: t == F.col("tag"))))
    return per_post.groupBy("source", "tag").agg(
        F.sum("occ").cast("long").alias("occurrences"), F.count("*").alias("posts"))


def harvest_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every harvest file with its date fields, record counts and late delivery."""
    frames = [f.select("source", "file_name", "_id") for f in _harvests(spark, tables_dir)]
    return PR.file_inventory(reduce(lambda a, b: a.unionByName(b), frames))


def harvest_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, ids, repeats, missing envelopes and languages, and files per source."""
    return reduce(lambda a, b: a.unionByName(b), [PR.harvest_profile(f) for f in _harvests(spark, tables_dir)])


def discover_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ``_source`` fields each source carries, with how many records carry each."""
    return reduce(lambda a, b: a.unionByName(b), [PR.discover_fields(f) for f in _harvests(spark, tables_dir)])


EXPLORED_FIELDS = {
    "twitter": ("source_location", "lang", "sentiment"),
    "instagram": ("lang", "sentiment"),
    "news": ("lang", "sentiment", "publisher"),
}


def field_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each location, language, label and publisher value per source."""
    parts = [PR.value_counts(harvest(spark, tables_dir, s), EXPLORED_FIELDS[s]) for s in SOURCES]
    return reduce(lambda a, b: a.unionByName(b), parts)


def duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post ids on more than one row of a source, with rows, files and versions."""
    frames = [f.select("source", "_id", "file_name", "_source") for f in _harvests(spark, tables_dir)]
    return reduce(lambda a, b: a.unionByName(b), [PR.duplicate_ids(f) for f in frames])


def top_locations(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent raw user locations among all tweets."""
    return PR.top_values(tweets(spark, tables_dir), "source_location", k)


def class_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label counts per source and language before relabelling; null language is a group."""
    cols = ["source", F.col("_source.lang").alias("lang"), F.col("_source.sentiment").alias("sentiment")]
    df = _union_common(_harvests(spark, tables_dir), cols)
    return df.groupBy("source", "lang").agg(F.count("*").alias("rows"), *C.label_counts())


def flatten_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News records with one column per field and the tag list joined into text."""
    return PR.flatten_envelope(read_table(spark, tables_dir, "news_harvest"))


def harvest_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` records of each source by file and id, as JSON text: a quick look at what was delivered."""
    def first_of(source: str) -> DataFrame:
        rows = harvest(spark, tables_dir, source).select("source", "file_name", "_id", F.to_json("_source").alias("record"))
        return PR.preview(rows, ["file_name", "_id", "record"], n)
    return reduce(lambda a, b: a.unionByName(b), [first_of(s) for s in SOURCES])


def approx_distinct_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct raw locations per language and month."""
    t = tweets(spark, tables_dir).where(F.col("lang").isNotNull() & F.col("source_location").isNotNull())
    out = SK.approx_distinct(t, ["lang", "month_num"], "source_location")
    return out.select("lang", F.col("month_num").cast("int"),
                      F.col("distinct_source_location").alias("distinct_locations"))


def approx_top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter raw locations per language (at least 1% of its located posts), found with
    mergeable sketches in one pass."""
    t = tweets(spark, tables_dir).where(F.col("lang").isNotNull() & F.col("source_location").isNotNull())
    return SK.heavy_hitters(t, "lang", "source_location", support=0.01)


def write_count_files(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Supplied-label counts written as one headered, key-sorted CSV file per language and
    month, read back with each row's position in its file."""
    counts = given_counts_frame(spark, tables_dir).drop("month")
    path = out or scratch_path(spark, "count-files")
    sinks.write_count_files(counts, path, ("lang", "month_num"), ("source_location", "sentiment"))
    back = sinks.read_headered_csv(spark, path, LOCATION_COUNT, numbered=True)
    return back.select("lang", F.col("month_num").cast("int"), "source_location", "sentiment", "count", "line_no")


def extract_non_en_messages(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Non-English tweets written as headerless, all-quoted message files, one folder per month,
    and read back with an explicit schema, for the classifier. A month is written by many tasks
    (part files of its folder), never funnelled through one."""
    t = tweets(spark, tables_dir).where(F.col("lang").isNotNull() & (F.col("lang") != "en"))
    msgs = t.select(F.col("month_num").cast("int"), "source_location", "lang", "main", "sentiment")
    path = out or scratch_path(spark, "messages")
    sinks.write_quoted_csv(msgs, path, partition_by=("month_num",))
    back = sinks.read_quoted_csv(spark, path, MESSAGE)
    return back.select(F.col("month_num").cast("int"), "source_location", "lang", "main", "sentiment")


def publisher_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplied news labels per publisher and month, with the positive share of polar labels.
    A null publisher is a group of its own; repeats count."""
    df = with_file_dates(read_table(spark, tables_dir, "news_harvest").select(
        F.col("_source.publisher").alias("publisher"), F.col("_source.sentiment").alias("sentiment"), "file_name"))
    s = F.col("sentiment")
    agg = df.groupBy("publisher", "month_num").agg(
        F.count("*").alias("rows"), F.count_if(s == "POSITIVE").alias("positive"),
        F.count_if(s == "NEGATIVE").alias("negative"))
    share = F.try_divide(F.col("positive").cast("double"), (F.col("positive") + F.col("negative")).cast("double"))
    return agg.select("publisher", F.col("month_num").cast("int"), "rows", "positive", "negative",
                      share.alias("positive_share"))


def tag_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and tag: posts carrying the tag and how many of them are POSITIVE or NEGATIVE,
    with the positive share. Each post counts once per distinct tag."""
    frames = _harvests(spark, tables_dir, ("instagram", "news"))
    df = _union_common(frames, ["source", F.col("_source.tags").alias("tags"),
                                F.col("_source.sentiment").alias("sentiment")])
    tags = F.array_distinct(F.filter("tags", lambda t: t.isNotNull()))
    ex = df.where(F.col("tags").isNotNull()).select("source", "sentiment", F.explode(tags).alias("tag"))
    s = F.col("sentiment")
    agg = ex.groupBy("source", "tag").agg(
        F.count("*").alias("posts"), F.count_if(s == "POSITIVE").alias("positive"),
        F.count_if(s == "NEGATIVE").alias("negative"))
    share = F.try_divide(F.col("positive").cast("double"), (F.col("positive") + F.col("negative")).cast("double"))
    return agg.withColumn("positive_share", share)


def unique_posts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each harvested post once, however often it was delivered, with the date of its earliest delivery.

    A post is an id with one content; ids are not reliable, so contents that share an id all stay and
    ``versions`` says how many there are. Written by source and month and returned as read back.
    """
    content = [name for name, _ in EXTRACT_FIELDS]
    rows = reduce(lambda a, b: a.unionByName(b), [project_source(harvest(spark, tables_dir, s), s) for s in SOURCES])
    once = cut_lineage(rows.groupBy("source", "id", *content).agg(
        F.min(F.struct("month_num", "day", "file_part")).alias("first"), F.count("*").alias("deliveries")))
    # few ids carry several contents, so only those are joined back
    several = once.groupBy("source", "id").agg(F.count("*").alias("versions")).where(F.col("versions") > 1)
    posts = once.join(several, ["source", "id"], "left").select(
        "source", "id", "first.*", *content, "deliveries", F.coalesce("versions", F.lit(1)).cast("long").alias("versions"))
    path = out or scratch_path(spark, "unique-posts")
    sinks.write_partitioned_dataset(posts, path, ["source", "month_num"])
    return spark.read.schema(posts.schema).parquet(path).select(*posts.columns)


def store_day_counts(posts: DataFrame, aliases: DataFrame, path: str) -> None:
    """Count polar posts per city key and day and store them by day. A day that is delivered again replaces its
    own counts only, so each day given must be complete."""
    per_location = posts.where(F.col("sentiment").isin(*P.POLAR)).groupBy("source_location", "month_num", "day").agg(
        *[F.count_if(F.col("sentiment") == x).alias(x.lower()) for x in P.POLAR])
    keyed = P.drop_blank_city(P.drop_country_names(P.with_city_key(per_location), P.alias_table(aliases)))
    counts = C.merge_partial_counts(keyed, ["city", "month_num", "day"], DAY_COUNTS)
    sinks.write_partitioned_dataset(counts.repartition("month_num", "day"), path, ["month_num", "day"])


def read_calendar(spark: SparkSession, path: str) -> DataFrame:
    """Day counts as stored, with months summed from days and the whole period from months."""
    days = spark.read.schema("city string, positive long, negative long, month_num int, day int").parquet(path)
    months = C.merge_partial_counts(days, ["city", "month_num"], DAY_COUNTS)
    period = C.merge_partial_counts(months, ["city"], DAY_COUNTS)
    levels = [df.withColumn("level", F.lit(name)) for name, df in (("day", days), ("month", months), ("period", period))]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), levels)
    share = F.col("positive") / (F.col("positive") + F.col("negative"))
    return rows.select("level", "city", "month_num", "day", "positive", "negative", share.alias("positive_share"))


def city_calendar_rollup(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Positive and negative tweets per city by day, month and whole period, from stored day counts."""
    path = out or scratch_path(spark, "day-counts")
    t = C.filter_language(tweets(spark, tables_dir), COUNTED_LANGS)
    store_day_counts(t, country_aliases(spark, tables_dir), path)
    return read_calendar(spark, path)


def mood_swings(spark: SparkSession, tables_dir: str, days: int = 28, least_z: float = 3.0) -> DataFrame:
    """Days on which the posts of a language were much happier or unhappier than over the ``days`` before.

    ``z`` measures the positive posts of a day in standard deviations from what ``usual_share``, the pooled share of the days
    before, lets expect. Posts are counted per day first, so the window sorts a year of days per language at most."""
    t = P.keep_polar(C.filter_language(tweets(spark, tables_dir), COUNTED_LANGS))
    count = [F.count(F.when(F.col("sentiment") == c.upper(), 1)).alias(c) for c in DAY_COUNTS]
    daily = t.groupBy("lang", *[F.col(c).cast("int").alias(c) for c in ("month_num", "day")]).agg(*count)
    place = F.datediff(F.make_date(F.lit(LEAP_YEAR), "month_num", "day"), F.make_date(F.lit(LEAP_YEAR), F.lit(1), F.lit(1)))
    before = Window.partitionBy("lang").orderBy("place").rangeBetween(-days, -1)
    n, p = F.col("positive") + F.col("negative"), F.col("usual_share")
    shares = daily.withColumn("place", place).withColumn("usual_share", F.sum("positive").over(before) / F.sum(n).over(before))
    z = F.when((p > 0) & (p < 1), (F.col("positive") - n * p) / F.sqrt(n * p * (1 - p)))
    swing = F.when(F.col("z") >= least_z, "up").when(F.col("z") <= -least_z, "down")
    return shares.withColumn("z", z).select("lang", "month_num", "day", "positive", "negative", "usual_share", "z",
                                            swing.alias("swing"))
