"""City counts that are kept between runs and brought up to date as harvest files arrive.

A store is a folder with two tables. ``files`` lists the harvest files already read, their month and the run that read
them. ``counts`` holds, by run and month, the city counts as they were after that run and before it. A run writes only
the months of its new files, and they become valid when its files are listed, in one file and last of all. A run that
breaks off before that leaves nothing that later runs see, and can simply be started again. One run at a time may write
to a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stimmung.functions.calendar import is_late_delivery
from stimmung.operators import counting as C
from stimmung.operators import places as P
from stimmung.plans.harvest import COUNTED_LANGS
from stimmung.session import cut_lineage, scratch_path
from stimmung.sources.tables import country_aliases, tweets

FILES = "file_name string, month_num int, run string"
COUNTS = ("lang string, city string, positive long, negative long, positive_before long, negative_before long, "
          "run string, month_num int")
CITY = ["month_num", "lang", "city"]


def files_read(spark: SparkSession, store: str) -> DataFrame:
    """The harvest files already counted: ``file_name, month_num, run``. A new store is set up if there is none."""
    spark.createDataFrame([], FILES).write.mode("ignore").parquet(f"{store}/files")
    return spark.read.schema(FILES).parquet(f"{store}/files")


def _stored(spark: SparkSession, store: str) -> DataFrame:
    spark.createDataFrame([], COUNTS).write.mode("ignore").partitionBy("run", "month_num").parquet(f"{store}/counts")
    return spark.read.schema(COUNTS).parquet(f"{store}/counts")


def kept_counts(spark: SparkSession, store: str) -> DataFrame:
    """The counts as they stand: ``month_num, lang, city, positive, negative``, each month from the last run that wrote it."""
    last = files_read(spark, store).groupBy("month_num").agg(F.max("run").alias("run"))
    return _stored(spark, store).join(last, ["month_num", "run"]).select(*CITY, "positive", "negative")


def add_posts(spark: SparkSession, store: str, posts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count the polar posts of files not read before and return the counts that this changed.

    ``posts`` has ``file_name, month_num, lang, source_location, sentiment``; rows of files already read are passed over, so
    a whole archive may be given again. Files whose names hold no month are left out. Returns ``month_num, lang, city``
    with the counts and the winning label before and after."""
    posts = posts.where(F.col("month_num").isNotNull())
    known = files_read(spark, store)
    new = cut_lineage(posts.select("file_name", F.col("month_num").cast("int").alias("month_num")).distinct()
                      .join(known, "file_name", "left_anti"))
    if new.isEmpty():
        return _changes(_stored(spark, store).where(F.lit(False)))
    number = known.agg(F.max(F.substring_index("run", "-", 1).cast("int"))).first()[0] or 0
    run = f"{number + 1:08d}-{uuid.uuid4().hex[:8]}"

    polar = P.keep_polar(C.filter_language(posts, COUNTED_LANGS)).join(new.select("file_name"), "file_name", "left_semi")
    located = polar.groupBy(F.col("month_num").cast("int").alias("month_num"), "lang", "source_location").agg(
        *[F.count_if(F.col("sentiment") == x).alias(x.lower()) for x in P.POLAR])
    keyed = P.drop_blank_city(P.drop_country_names(P.with_city_key(located), P.alias_table(aliases)))
    none = F.lit(0).cast("long")
    added = keyed.select(*CITY, "positive", "negative", none.alias("positive_before"), none.alias("negative_before"))
    before = kept_counts(spark, store).join(new.select("month_num").distinct(), "month_num", "left_semi").select(
        *CITY, "positive", "negative", F.col("positive").alias("positive_before"), F.col("negative").alias("negative_before"))
    sums = C.merge_partial_counts(added.unionByName(before), CITY,
                                  ["positive", "negative", "positive_before", "negative_before"])
    sums.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run", "month_num").parquet(f"{store}/counts")
    new.withColumn("run", F.lit(run)).coalesce(1).write.mode("append").parquet(f"{store}/files")
    return _changes(_stored(spark, store).where(F.col("run") == run))


def _changes(counts: DataFrame) -> DataFrame:
    def winner(positive: str, negative: str):
        return F.when(F.col(positive) > F.col(negative), "POSITIVE").when(F.col(negative) > 0, "NEGATIVE")
    changed = counts.where((F.col("positive") != F.col("positive_before")) | (F.col("negative") != F.col("negative_before")))
    return changed.select(*CITY, "positive_before", "negative_before", F.col("positive").alias("positive_after"),
                          F.col("negative").alias("negative_after"),
                          winner("positive_before", "negative_before").alias("winner_before"),
                          winner("positive", "negative").alias("winner_after"))


def late_delivery_update(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """What late tweet files change in the city counts.

    One run counts the files delivered to the folder of their own month; the next reads only those delivered later and
    redoes only their months. Returns the counts that the late files changed."""
    store = store or scratch_path(spark, "kept-counts")
    posts, aliases = tweets(spark, tables_dir), country_aliases(spark, tables_dir)
    late = is_late_delivery("file_name")
    add_posts(spark, store, posts.where(~late), aliases)
    return add_posts(spark, store, posts.where(late), aliases)
