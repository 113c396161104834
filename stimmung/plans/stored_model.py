"""Train a sentiment model once, store it, and use it again: for the city map, for later months and other
sources, and to see when it needs retraining."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stimmung.functions.places import city_key
from stimmung.functions.text import terms
from stimmung.operators import features as FT
from stimmung.operators import maps as M
from stimmung.operators import naive_bayes as NB
from stimmung.operators import places as P
from stimmung.operators.model_search import Model, held_out_flag
from stimmung.plans import classifier as CL
from stimmung.session import cut_lineage, scratch_path
from stimmung.sources import sinks
from stimmung.sources.tables import HARVEST_TABLES, POST_KEY, country_aliases, gazetteer, read_table, tweets, with_file_dates

MONTHS = tuple(range(1, 11))
# A hashtag in a text, without its sign.
HASHTAG = r"#([\p{L}\p{M}\p{Nd}_]+)"


def train_map_model(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Fit the multinomial model on the balanced training posts, store it at ``path`` and return it."""
    rows = CL.balanced_rows(CL.posts(spark, tables_dir), ties=[F.col("main").asc_nulls_first()])
    labelled = cut_lineage(rows.select(*POST_KEY, "lang", F.col("sentiment").alias("label"), "terms"))
    return CL.store_model(CL.multinomial_model(labelled), path)


def harvest_to_map(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """From the raw tweet harvest to the monthly city map in one job.

    Trains a model and stores it at ``{out}/model``, labels the unclassified French and German posts that hold a
    known term, counts posts per location, finds each Swiss city's winner per month and language, sums the
    winners over languages and writes the map's data file to ``{out}/map``: one JSON object, month number to
    city to sentiment.
    """
    out = out or scratch_path(spark, "harvest-to-map")
    model = train_map_model(spark, tables_dir, f"{out}/model")
    where = ["lang", "month_num", "source_location"]
    neutral = CL.posts(spark, tables_dir).where(F.col("sentiment") == "NEUTRAL").withColumn("terms", terms("main"))
    new = NB.score_multinomial(neutral, model, [*POST_KEY, *where]).where("known").select(
        *where, F.col("predicted").alias("sentiment"))
    polar = P.keep_polar(tweets(spark, tables_dir).where(F.col("lang").isin("en", *CL.LANGS)))
    counts = polar.select(*where, "sentiment").unionByName(new).groupBy(*where, "sentiment").agg(F.count("*").alias("count"))
    cleaned = P.clean_city_counts(counts, P.alias_table(country_aliases(spark, tables_dir)))
    coords = P.swiss_coordinates(gazetteer(spark, tables_dir)).select("city", "latitude", "longitude")
    winners = P.attach_coordinates(P.polar_winner(cleaned, ["city", "month_num", "lang"]), coords)
    markers = cut_lineage(M.monthly_markers(winners))
    sinks.write_text(M.month_keyed_document(markers), f"{out}/map", "payload")
    return markers


def unclassified_posts(spark: SparkSession, tables_dir: str, months: Sequence[int]) -> DataFrame:
    """French and German posts of all three sources that are NEUTRAL or have no label, with their terms."""
    def rows(source: str) -> DataFrame:
        text = (F.concat_ws(" ", "_source.title", "_source.extract") if source == "news" else F.col("_source.main"))
        df = read_table(spark, tables_dir, HARVEST_TABLES[source])
        return df.where(F.col("_source.lang").isin(*CL.LANGS)
                        & F.coalesce(F.col("_source.sentiment") == "NEUTRAL", F.lit(True))).select(
            F.xxhash64(F.col("_metadata.file_path")).alias("pf"), F.col("_metadata.row_index").alias("pr"),
            F.lit(source).alias("source"), "_id", "file_name", F.col("_source.lang").alias("lang"), terms(text).alias("terms"))
    posts = reduce(lambda a, b: a.unionByName(b), [rows(s) for s in HARVEST_TABLES])
    return with_file_dates(posts).where(F.col("month_num").isin(*months))


def score_with_stored_model(spark: SparkSession, tables_dir: str, model_path: str, out: str | None = None,
                            months: Sequence[int] = MONTHS) -> DataFrame:
    """Label the unclassified posts of the given months with a model stored earlier; nothing is trained.

    Posts are written by source and month, and a month scored again replaces that month only. Posts without a
    term that the model knows stay NEUTRAL. Returns the months scored, as read back.
    """
    keep = [*POST_KEY, "source", "_id", "file_name", "lang", "month_num"]
    scored = NB.score_multinomial(unclassified_posts(spark, tables_dir, months), CL.load_model(spark, model_path), keep)
    good = 1 / (1 + F.exp(F.col("score_NEGATIVE") - F.col("score_POSITIVE")))
    rows = scored.select("source", "_id", "file_name", "lang", "month_num", "known",
                         F.when(F.col("known"), F.col("predicted")).otherwise("NEUTRAL").alias("sentiment"),
                         F.when(F.col("known"), good).alias("positive_probability"))
    path = out or scratch_path(spark, "scored-posts")
    sinks.write_partitioned_dataset(rows, path, ["source", "month_num"])
    return spark.read.schema(rows.schema).parquet(path).where(F.col("month_num").isin(*months)).select(*rows.columns)


def instagram_to_map(spark: SparkSession, tables_dir: str, model_path: str, out: str | None = None) -> DataFrame:
    """Instagram posts on the monthly city map. They have no location, so a post belongs to every Swiss city that one of its
    tags, or a hashtag in its text, names.

    Posts without a supplied label get that of the stored model, if it knows their language and a term; nothing is trained.
    Each city's winner of the month is written to ``{out}`` in the form of the tweet map."""
    posts = with_file_dates(read_table(spark, tables_dir, HARVEST_TABLES["instagram"]).select(
        F.xxhash64(F.col("_metadata.file_path")).alias("pf"), F.col("_metadata.row_index").alias("pr"), "file_name",
        F.col("_source.sentiment").alias("sentiment"), F.col("_source.tags").alias("tags"), F.col("_source.main").alias("main")))
    none = F.array().cast("array<string>")
    hashtags = F.regexp_extract_all("main", F.lit(HASHTAG), F.lit(1))
    places = F.concat(F.coalesce("tags", none), F.coalesce(hashtags, none))
    keys = F.array_distinct(F.transform(places, city_key))
    cities = P.kept_swiss_cities(gazetteer(spark, tables_dir), country_aliases(spark, tables_dir))
    named = cut_lineage(P.attach_coordinates(posts.select(
        *POST_KEY, F.col("month_num").cast("int").alias("month_num"), "sentiment", F.explode(keys).alias("city")), cities))

    open_posts = unclassified_posts(spark, tables_dir, MONTHS).where(F.col("source") == "instagram").join(
        named.select(*POST_KEY).distinct(), POST_KEY, "left_semi")
    given = NB.score_multinomial(open_posts, CL.load_model(spark, model_path), [*POST_KEY, "lang"]).where("known").select(
        *POST_KEY, "predicted")
    label = F.when(F.col("sentiment").isin(*CL.POLAR), F.col("sentiment")).otherwise(F.col("predicted"))
    where = ["month_num", "city", "latitude", "longitude"]
    counts = cut_lineage(named.join(given, POST_KEY, "left").withColumn("label", label).groupBy(*where).agg(
        *[F.count_if(F.col("label") == x).alias(x.lower()) for x in CL.POLAR],
        F.count_if(F.col("label").isNull()).alias("unlabelled")))
    per_label = F.array(*[F.struct(F.lit(x).alias("sentiment"), F.col(x.lower()).alias("count")) for x in CL.POLAR])
    polar = counts.select(*where, F.inline(per_label)).where(F.col("count") > 0)
    document = M.month_keyed_document(P.polar_winner(polar, where))
    sinks.write_text(document, out or scratch_path(spark, "instagram-map"), "payload")
    return counts.select("month_num", "city", "positive", "negative", "unlabelled", "latitude", "longitude")


def evaluate_stored_model(spark: SparkSession, tables_dir: str, model_path: str, seed: int = 42) -> DataFrame:
    """How well the tuned model stored at ``model_path`` labels French and German posts of each source that it was not
    trained on: the held-out tweets, and all labelled Instagram posts and news. Nothing is trained."""
    def rows(source: str) -> DataFrame:
        text = F.concat_ws(" ", "_source.title", "_source.extract") if source == "news" else F.col("_source.main")
        return read_table(spark, tables_dir, HARVEST_TABLES[source]).select(
            F.xxhash64(F.col("_metadata.file_path")).alias("pf"), F.col("_metadata.row_index").alias("pr"),
            F.lit(source).alias("source"), "_id", F.col("_source.lang").alias("lang"),
            F.col("_source.sentiment").alias("label"), text.alias("main"))
    posts = reduce(lambda a, b: a.unionByName(b), [rows(s) for s in HARVEST_TABLES])
    unseen = (F.col("source") != "twitter") | held_out_flag(F.col("_id"), seed)
    posts = posts.where(F.col("lang").isin(*CL.LANGS) & F.col("label").isin(*CL.POLAR) & unseen & (F.size(terms("main")) > 0))
    keep = [*POST_KEY, "source", "lang", "label"]
    clean = CL.cleaned(spark, tables_dir, posts, keep).select(*keep, terms("text").alias("terms"))
    right = F.col("predicted") == F.col("label")
    per_label = [F.count_if((F.col("label") == x) & ok).alias(f"{x.lower()}_{name}")
                 for x in CL.POLAR for name, ok in (("posts", F.lit(True)), ("right", right))]
    return Model.load(spark, model_path).predict(clean).groupBy("source", "lang").agg(
        *per_label, F.count_if(~F.col("known")).alias("unknown"), F.avg(right.cast("double")).alias("accuracy"))


def model_month_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a model trained on all earlier months labels each month's posts, per language.

    Each month's weights are summed once and added to every later month's model; all models are fitted and
    applied in the same few aggregations.
    """
    polar = P.keep_polar(CL.posts(spark, tables_dir)).withColumns({"label": F.col("sentiment"), "terms": terms("main")})
    posts = cut_lineage(polar.where((F.size("terms") > 0) & F.col("month_num").isNotNull()).select(
        *POST_KEY, "lang", "month_num", "label", "terms"))
    by = ["lang", "month_num"]
    later = F.explode(F.filter(F.sequence(F.lit(1), F.lit(12)), lambda m: m > F.col("month_num"))).alias("month_num")
    sums = FT.unit_weights(posts, [*by, "label"]).groupBy(*by, "label", "term").agg(F.sum("w").alias("w"))
    training = posts.select("lang", "label", later)
    model = cut_lineage(NB.fit_multinomial(sums.select("lang", "label", "term", "w", later), training, by=by))
    trained = training.groupBy(*by).agg(F.count("*").alias("trained"))
    scored = NB.score_multinomial(posts, model, [*POST_KEY, *by, "label"], by).join(trained, by)
    right = F.col("predicted") == F.col("label")
    per_label = [F.count_if((F.col("label") == x) & ok).alias(f"{x.lower()}_{name}")
                 for x in CL.POLAR for name, ok in (("posts", F.lit(True)), ("right", right))]
    return scored.groupBy(*by, "trained").agg(
        *per_label, F.count_if(~F.col("known")).alias("unknown"), F.avg(right.cast("double")).alias("accuracy")).select(
        "lang", F.col("month_num").cast("int"), "trained", "positive_posts", "positive_right", "negative_posts",
        "negative_right", "unknown", "accuracy")
