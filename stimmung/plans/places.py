"""Jobs over the combined location counts: cleaning, totals, winners and coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stimmung.functions.places import address_country, city_key, city_key_dotted, display_name, sentiment_colour
from stimmung.operators import places as P
from stimmung.operators.maps import positive_share
from stimmung.session import scratch_path
from stimmung.sources import sinks
from stimmung.sources.count_files import parsed_counts
from stimmung.sources.tables import country_aliases, gazetteer, read_table, tweets

# Where an address names the canton, counted from its end; the country's four names follow.
CANTON_FIELD = -5


def merge_count_files(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stack all count files into one combined counts table, one row per data line.

    The table is exported as headered CSV and returned as read back.
    """
    counts = parsed_counts(spark, tables_dir)
    path = out or scratch_path(spark, "combined-counts")
    sinks.write_table_csv(counts, path)
    return sinks.read_headered_csv(spark, path, counts.schema)


def flagship_counts(counts: DataFrame) -> DataFrame:
    """Model counts of every language plus the supplied counts of English only."""
    return counts.where((F.col("method") == "bayes") | ((F.col("method") == "given") & (F.col("lang") == "en")))


def city_month_sentiment_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dominant sentiment per Swiss city, month and language, with coordinates."""
    names = P.alias_table(country_aliases(spark, tables_dir))
    counts = flagship_counts(parsed_counts(spark, tables_dir))
    cleaned = P.clean_city_counts(counts, names)
    winners = P.polar_winner(cleaned, ["city", "month_num", "month", "lang"])
    coords = P.swiss_coordinates(gazetteer(spark, tables_dir)).select("city", "latitude", "longitude")
    joined = P.attach_coordinates(winners, coords)
    return joined.select("city", "month", F.col("month_num").cast("int"), "lang", "sentiment",
                         "count", "latitude", "longitude")


def city_month_sentiment(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Flagship: dominant sentiment per Swiss city, month and language, from model counts plus
    English supplied counts. The flat winners table is written as headered CSV for the map step
    and returned as read back. Only finished winners, at most one per city, month and language, go
    through the single writing task."""
    winners = city_month_sentiment_frame(spark, tables_dir)
    path = out or scratch_path(spark, "city-month-sentiment")
    sinks.write_table_csv(winners.repartition(1), path)
    return sinks.read_headered_csv(spark, path, winners.schema)


def city_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-period POSITIVE and NEGATIVE totals per method and city key."""
    names = P.alias_table(country_aliases(spark, tables_dir))
    cleaned = P.clean_city_counts(parsed_counts(spark, tables_dir), names)
    return cleaned.groupBy("method", "city", "sentiment").agg(F.sum("count").alias("total"))


def _summary(spark: SparkSession, tables_dir: str, keys: list[str], counts: DataFrame,
             dotted: bool = False) -> DataFrame:
    names = P.alias_table(country_aliases(spark, tables_dir), dotted=dotted)
    cleaned = P.clean_city_counts(counts, names, dotted=dotted)
    winners = P.polar_winner(cleaned, keys)
    coords = P.swiss_coordinates(gazetteer(spark, tables_dir)).select("city", "latitude", "longitude", "country")
    return P.attach_coordinates(winners, coords)


def city_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-period dominant sentiment per Swiss city for supplied and model counts separately,
    with coordinates, display name and marker colour."""
    df = _summary(spark, tables_dir, ["method", "city"], parsed_counts(spark, tables_dir))
    return df.select("method", "city", display_name("city").alias("display_name"), "sentiment", "count",
                     "latitude", "longitude", "country", sentiment_colour("sentiment").alias("colour"))


def city_summary_dotted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`city_summary`, with the dotted city key that keeps periods."""
    df = _summary(spark, tables_dir, ["method", "city"], parsed_counts(spark, tables_dir), dotted=True)
    return df.select("method", "city", "sentiment", "count", "latitude", "longitude", "country",
                     sentiment_colour("sentiment").alias("colour"))


def city_summary_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-period dominant model sentiment per Swiss city, for French and German separately."""
    counts = parsed_counts(spark, tables_dir).where(
        (F.col("method") == "bayes") & F.col("lang").isin("fr", "de"))
    df = _summary(spark, tables_dir, ["lang", "city"], counts)
    return df.select("lang", "city", "sentiment", "count", "latitude", "longitude")


def swiss_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One coordinate row per gazetteer key whose preferred entry lies in Switzerland."""
    return P.swiss_coordinates(gazetteer(spark, tables_dir))


def geocode_cities(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Coordinates and country for every cleaned city key of the count files; keys the
    gazetteer lacks keep nulls. The geocoded table is written for reuse and returned as read back."""
    names = P.alias_table(country_aliases(spark, tables_dir))
    keys = P.drop_blank_city(P.drop_country_names(P.with_city_key(parsed_counts(spark, tables_dir)), names))
    geo = P.geocode(keys.select("city").distinct(), gazetteer(spark, tables_dir))
    geo = geo.select("city", "place_id", "latitude", "longitude", "country")
    path = out or scratch_path(spark, "geocoded-cities")
    sinks.write_table_csv(geo, path)
    return sinks.read_headered_csv(spark, path, geo.schema)


def _location_keys(spark: SparkSession, tables_dir: str, dotted: bool) -> DataFrame:
    names = P.alias_table(country_aliases(spark, tables_dir), dotted=dotted).withColumn("_alias", F.lit(True))
    locs = tweets(spark, tables_dir).select("source_location").where(F.col("source_location").isNotNull()).distinct()
    key = city_key_dotted("source_location") if dotted else city_key("source_location")
    locs = locs.withColumn("city", key).join(names, "city", "left")
    kept = F.col("_alias").isNull()
    if not dotted:
        kept = kept & (F.col("city") != "")
    return locs.select("source_location", "city", kept.alias("kept"))


def city_key_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw tweet location, its city key and whether the key survives cleaning."""
    return _location_keys(spark, tables_dir, dotted=False)


def city_key_map_dotted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw tweet location, its dotted city key and whether it survives cleaning."""
    return _location_keys(spark, tables_dir, dotted=True)


def city_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which raw spellings share a city key: spellings, posts and the most used spelling."""
    names = P.alias_table(country_aliases(spark, tables_dir))
    posts = tweets(spark, tables_dir).select("source_location").where(F.col("source_location").isNotNull())
    per_spelling = posts.groupBy("source_location").count()
    keyed = P.drop_blank_city(P.drop_country_names(P.with_city_key(per_spelling), names))
    agg = keyed.groupBy("city").agg(
        F.count("*").alias("spellings"),
        F.sum("count").alias("posts"),
        F.min(F.struct(F.negative("count"), F.col("source_location"))).alias("top"),
    )
    return agg.select("city", "spellings", "posts", F.col("top.source_location").alias("top_spelling"))


def city_positive_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True positive share per city and month over all polar counts, not winners only."""
    names = P.alias_table(country_aliases(spark, tables_dir))
    cleaned = P.clean_city_counts(flagship_counts(parsed_counts(spark, tables_dir)), names)
    return positive_share(cleaned, ["city", "month_num"])


def count_consistency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language, month and raw location: supplied against model totals, and whether any
    polar count fell during relabelling."""
    labels = ("POSITIVE", "NEGATIVE", "NEUTRAL")
    counts = parsed_counts(spark, tables_dir).where(
        F.col("lang").isin("fr", "de") & F.col("sentiment").isin(*labels))

    def s(method: str, label: str | None = None):
        cond = F.col("method") == method
        if label:
            cond = cond & (F.col("sentiment") == label)
        return F.coalesce(F.sum(F.when(cond, F.col("count"))), F.lit(0))

    agg = counts.groupBy("lang", "month", "source_location").agg(
        s("given").alias("given_total"), s("bayes").alias("bayes_total"),
        s("given", "POSITIVE").alias("_gp"), s("bayes", "POSITIVE").alias("_bp"),
        s("given", "NEGATIVE").alias("_gn"), s("bayes", "NEGATIVE").alias("_bn"),
    )
    return agg.select(
        "lang", "month", "source_location", "given_total", "bayes_total",
        (F.col("_bp") < F.col("_gp")).alias("positive_fell"),
        (F.col("_bn") < F.col("_gn")).alias("negative_fell"),
        (F.col("given_total") == F.col("bayes_total")).alias("balanced"),
    )


def city_key_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tweets per language and month reach the map: with a location, with a kept city
    key (non-empty, not a country name) and with a key that has Swiss coordinates. Tweets are counted per
    location before any place work."""
    names = P.alias_table(country_aliases(spark, tables_dir)).withColumn("_alias", F.lit(True))
    swiss = P.swiss_coordinates(gazetteer(spark, tables_dir)).select("city", F.lit(True).alias("_swiss"))
    t = tweets(spark, tables_dir).where(F.col("lang").isNotNull()).groupBy(
        "lang", F.col("month_num").cast("int").alias("month_num"), "source_location").agg(F.count("*").alias("n"))
    t = t.withColumn("city", city_key("source_location")).join(names, "city", "left").join(swiss, "city", "left")
    kept = (F.col("city") != "") & F.col("_alias").isNull()

    def posts(condition=F.lit(True)):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return t.groupBy("lang", "month_num").agg(
        posts().alias("posts"), posts(F.col("source_location").isNotNull()).alias("located"),
        posts(kept).alias("keyed"), posts(kept & F.col("_swiss").isNotNull()).alias("mapped"))


def happiest_cities(spark: SparkSession, tables_dir: str, z: float = 1.96) -> DataFrame:
    """Swiss cities ranked by how positive their posts are over the whole period.

    The score is the lower end of the Wilson interval of the positive share, so a city needs many posts, not
    only good ones, to lead. All polar counts go in, not just each month's winners. The ranking is one
    sort of finished rows, at most one per mapped city.
    """
    names = P.alias_table(country_aliases(spark, tables_dir))
    counts = P.clean_city_counts(flagship_counts(parsed_counts(spark, tables_dir)), names)
    sums = counts.groupBy("city").agg(*[
        F.coalesce(F.sum(F.when(F.col("sentiment") == x, F.col("count"))), F.lit(0)).cast("long").alias(x.lower())
        for x in P.POLAR]).withColumn("n", F.col("positive") + F.col("negative")).where(F.col("n") > 0)
    coords = P.swiss_coordinates(gazetteer(spark, tables_dir)).select("city", "latitude", "longitude")
    ratio, n = F.col("positive") / F.col("n"), F.col("n")
    spread = z * F.sqrt(ratio * (1 - ratio) / n + z * z / (4 * n * n))
    scored = P.attach_coordinates(sums, coords).withColumns({
        "ratio": ratio, "score": F.round((ratio + z * z / (2 * n) - spread) / (1 + z * z / n), 9)})
    rank = F.row_number().over(Window.orderBy(F.desc("score"), F.desc("n"), "city"))
    return scored.select(rank.cast("int").alias("rank"), "city", "positive", "negative", "ratio", "score",
                         "latitude", "longitude")


def pooled_coordinates(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One position per Swiss city from the coordinates that earlier geocoding runs saved, and how far the runs
    disagree. The pooled table is written for later jobs to attach and returned as read back."""
    pooled = P.pool_coordinates(read_table(spark, tables_dir, "saved_coordinates"))
    path = out or scratch_path(spark, "pooled-coordinates")
    pooled.write.mode("errorifexists").parquet(path)
    return spark.read.schema(pooled.schema).parquet(path)


def place_misspelt_cities(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Places for city keys that the gazetteer lacks but for one letter, so that their posts reach the map.

    The matches are written for map jobs to attach and returned as read back. Keys that the gazetteer has are not
    touched."""
    names = P.alias_table(country_aliases(spark, tables_dir))
    located = parsed_counts(spark, tables_dir).groupBy("source_location").agg(F.sum("count").alias("count"))
    weights = P.with_city_key(located).groupBy("city").agg(F.sum("count").alias("count"))
    places = gazetteer(spark, tables_dir)
    unknown = P.drop_blank_city(P.drop_country_names(weights, names)).join(places.select("city"), "city", "left_anti")
    matches = P.match_misspelt(unknown, places, weights).select(
        "city", "count", "candidates", "matched_city", "place_id", "latitude", "longitude", "country")
    path = out or scratch_path(spark, "misspelt-cities")
    matches.write.mode("errorifexists").parquet(path)
    return spark.read.schema(matches.schema).parquet(path)


def canton_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative posts per canton, month and language, over all counts of its cities and not only winners.
    Cities whose address names no canton form a group of their own."""
    names = P.alias_table(country_aliases(spark, tables_dir))
    counts = P.clean_city_counts(flagship_counts(parsed_counts(spark, tables_dir)), names)
    chosen = P.chosen_gazetteer_rows(gazetteer(spark, tables_dir)).where(F.col("country") == P.SWISS)
    canton = address_country("address", CANTON_FIELD)
    cities = chosen.select("city", F.when(canton != "", canton).alias("canton"))
    label = {c: F.coalesce(F.sum(F.when(F.col("sentiment") == c.upper(), F.col("count"))), F.lit(0)).cast("long").alias(c)
             for c in ("positive", "negative")}
    by_city = counts.groupBy("city", F.col("month_num").cast("int").alias("month_num"), "lang").agg(*label.values())
    sums = P.attach_coordinates(by_city, cities).groupBy("canton", "month_num", "lang").agg(
        F.count("*").alias("cities"), F.sum("positive").alias("positive"), F.sum("negative").alias("negative"))
    return sums.withColumn("positive_share", F.try_divide("positive", F.col("positive") + F.col("negative")))
