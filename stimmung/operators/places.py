"""Place cleaning, dominant sentiment and coordinates.

Counts are aggregated before any place work, so the costly steps run per location and not per
post. Dominant sentiment is found with one conditional aggregate per group (no window sort):
the larger of the POSITIVE and NEGATIVE sums wins, and a tie goes to NEGATIVE.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stimmung.functions.places import address_country, city_key, city_key_dotted, distance_km, strip_text

POLAR = ("POSITIVE", "NEGATIVE")
SWISS = "Suisse"


def alias_table(aliases: DataFrame, dotted: bool = False) -> DataFrame:
    """Country names to drop as city keys, as a one-column table ``city``; joined, it needs no
    round trip through the Spark driver and no size limit."""
    if dotted:
        aliases = aliases.where(F.col("in_dotted"))
    return aliases.select(F.col("name").alias("city")).distinct()


def alias_list(aliases: DataFrame) -> Column:
    """The same names as one value, an array, for streams: a joined table would be broadcast again in every batch."""
    return alias_table(aliases).agg(F.collect_set("city")).scalar()


def with_city_key(df: DataFrame, dotted: bool = False, location: str = "source_location") -> DataFrame:
    return df.withColumn("city", city_key_dotted(location) if dotted else city_key(location))


def drop_country_names(df: DataFrame, names: DataFrame | Column | Iterable[str], key: str = "city") -> DataFrame:
    """Drop rows whose key equals a name of the country (a table from :func:`alias_table`, a value from
    :func:`alias_list`, or a list). Null keys are dropped too."""
    df = df.where(F.col(key).isNotNull())
    if isinstance(names, DataFrame):
        return df.join(names.withColumnRenamed("city", key), key, "left_anti")
    if isinstance(names, Column):
        return df.where(~F.array_contains(names, F.col(key)))
    return df.where(~F.col(key).isin(list(names)))


def drop_blank_city(df: DataFrame, key: str = "city") -> DataFrame:
    return df.where(F.col(key) != "")


def keep_polar(df: DataFrame) -> DataFrame:
    return df.where(F.col("sentiment").isin(*POLAR))


def clean_city_counts(counts: DataFrame, names: DataFrame | Column | Sequence[str], dotted: bool = False) -> DataFrame:
    """City key, country names and blank keys removed, polar labels only.

    The dotted variant keeps empty keys, as its map export did.
    """
    df = with_city_key(counts, dotted)
    df = drop_country_names(df, names)
    if not dotted:
        df = drop_blank_city(df)
    return keep_polar(df)


def polar_winner(df: DataFrame, keys: Sequence[str], count: str = "count") -> DataFrame:
    """Per group of ``keys``, the sentiment with the larger summed count; ties go to NEGATIVE.

    ``df`` holds polar rows only. Returns ``keys..., sentiment, count`` where count is the
    winner's sum alone.
    """
    pos = F.col("sentiment") == "POSITIVE"
    neg = F.col("sentiment") == "NEGATIVE"
    agg = df.groupBy(*keys).agg(
        F.sum(F.when(pos, F.col(count))).alias("_pos"),
        F.sum(F.when(neg, F.col(count))).alias("_neg"),
        F.max(pos).alias("_has_pos"),
        F.max(neg).alias("_has_neg"),
    )
    pos_wins = F.col("_has_pos") & (
        ~F.col("_has_neg") | (F.coalesce(F.col("_pos"), F.lit(0)) > F.coalesce(F.col("_neg"), F.lit(0))))
    return agg.select(
        *keys,
        F.when(pos_wins, "POSITIVE").otherwise("NEGATIVE").alias("sentiment"),
        F.when(pos_wins, F.col("_pos")).otherwise(F.col("_neg")).alias("count"),
    )


def chosen_gazetteer_rows(gazetteer: DataFrame) -> DataFrame:
    """One row per gazetteer key: the lowest priority, then the lowest ``place_id``.

    Returns ``city, place_id, latitude, longitude, address, country`` where country is the
    third-from-last comma field of the address.
    """
    best = gazetteer.groupBy("city").agg(
        F.min(F.struct("priority", "place_id", "latitude", "longitude", "address")).alias("g"))
    return best.select(
        "city", "g.place_id", "g.latitude", "g.longitude", "g.address",
        address_country("g.address").alias("country"),
    )


def swiss_coordinates(gazetteer: DataFrame, country: str = SWISS) -> DataFrame:
    """Keys whose chosen gazetteer row lies in ``country``: ``city, place_id, latitude, longitude, country``."""
    chosen = chosen_gazetteer_rows(gazetteer)
    return chosen.where(F.col("country") == country).select(
        "city", "place_id", "latitude", "longitude", "country")


def kept_swiss_cities(gazetteer: DataFrame, aliases: DataFrame) -> DataFrame:
    """``city, latitude, longitude`` of the Swiss city keys that cleaning keeps."""
    coords = swiss_coordinates(gazetteer).select("city", "latitude", "longitude")
    return drop_blank_city(drop_country_names(coords, alias_table(aliases)))


def pool_coordinates(saved: DataFrame, country: str = SWISS) -> DataFrame:
    """Pool saved lookups ``(city, latitude, longitude, country)`` into one position per city of ``country``.

    The position found most often wins; ties go to the lower latitude, then the lower longitude. Failed lookups
    and namesakes abroad are left out. ``lookups`` and ``agreeing`` count rows, ``positions`` distinct
    positions, and ``farthest_km`` is the greatest distance from the chosen position to another.
    """
    rows = saved.select(strip_text("city").alias("city"), "latitude", "longitude", strip_text("country").alias("country"))
    found = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("latitude", "longitude")]
    rows = rows.where((F.col("city") != "") & (F.col("country") == country) & found[0] & found[1])
    pairs = rows.groupBy("city", "latitude", "longitude").agg(F.count("*").alias("n"))
    chosen = pairs.groupBy("city").agg(
        F.min(F.struct(F.negative("n").alias("n"), "latitude", "longitude")).alias("best"),
        F.sum("n").alias("lookups"), F.count("*").alias("positions"))
    far = pairs.join(chosen, "city").groupBy("city", "best", "lookups", "positions").agg(F.max(
        distance_km("best.latitude", "best.longitude", "latitude", "longitude")).alias("farthest_km"))
    return far.select("city", "best.latitude", "best.longitude", "lookups", F.negative("best.n").alias("agreeing"),
                      "positions", "farthest_km")


def near_keys(keys: DataFrame, others: DataFrame, least_length: int = 4) -> DataFrame:
    """``(city, other)``: each key beside those of ``others`` that one inserted, deleted or replaced letter makes of it.

    Both sides are one-column tables ``city`` of distinct keys. Two such keys are equal once a single letter is taken
    out of one or both, so they are joined by what is left, and only those that meet are compared. Keys of fewer than
    ``least_length`` letters have no neighbours, as too many would fit them."""
    def shortened(df: DataFrame) -> DataFrame:
        places = F.sequence(F.lit(1), F.length("city"))
        without = F.transform(places, lambda i: F.concat(
            F.substr("city", F.lit(1), i - 1), F.substr("city", i + 1)))
        whole = F.array("city")
        return df.where(F.col("city") != "").select("city", F.explode(F.array_distinct(F.concat(whole, without))).alias("left"))

    long_enough = keys.where(F.length("city") >= least_length)
    met = shortened(long_enough).join(shortened(others).withColumnRenamed("city", "other"), "left")
    return met.select("city", "other").distinct().where(F.levenshtein("city", "other") == 1)


def match_misspelt(unknown: DataFrame, gazetteer: DataFrame, weights: DataFrame) -> DataFrame:
    """``unknown (city)`` with the gazetteer key that each probably means, and that key's place.

    Of the keys one letter away the one with the largest ``count`` in ``weights (city, count)`` is taken, then the first in
    code-point order. ``candidates`` tells how many there were; without any the other columns are null."""
    chosen = chosen_gazetteer_rows(gazetteer).select("city", "place_id", "latitude", "longitude", "country")
    near = near_keys(unknown.select("city"), chosen.select("city"))
    own = weights.select(F.col("city").alias("other"), "count")
    order = F.struct(F.negative(F.coalesce("count", F.lit(0))).alias("minus"), F.col("other").alias("matched_city"))
    best = near.join(own, "other", "left").groupBy("city").agg(
        F.count("*").cast("int").alias("candidates"), F.min(order).alias("best"))
    matched = best.select("city", "candidates", "best.matched_city").join(
        chosen.withColumnRenamed("city", "matched_city"), "matched_city")
    return unknown.join(matched, "city", "left").withColumn("candidates", F.coalesce("candidates", F.lit(0)))


def attach_coordinates(df: DataFrame, coords: DataFrame, how: str = "inner") -> DataFrame:
    """Equi-join on the city key. ``coords`` has one row per key; Spark broadcasts it when its
    size is under ``spark.sql.autoBroadcastJoinThreshold`` and sort-merge joins otherwise."""
    return df.join(coords, "city", how)


def geocode(keys: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Left join of distinct city keys to their chosen gazetteer row; unknown keys keep nulls."""
    chosen = chosen_gazetteer_rows(gazetteer).select("city", "place_id", "latitude", "longitude", "country")
    return keys.join(chosen, "city", "left")
