"""What people in each Swiss city write about, and how far the labelling methods agree there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stimmung.functions.places import city_key
from stimmung.functions.text import terms
from stimmung.operators import naive_bayes as NB
from stimmung.operators.places import kept_swiss_cities
from stimmung.plans import classifier as CL
from stimmung.session import cut_lineage
from stimmung.sources.tables import POST_KEY, country_aliases, gazetteer, read_table, tweets


def in_swiss_cities(spark: SparkSession, tables_dir: str, posts: DataFrame) -> DataFrame:
    """Posts whose location names a Swiss city, with its key in ``city``."""
    cities = kept_swiss_cities(gazetteer(spark, tables_dir), country_aliases(spark, tables_dir)).select("city")
    return posts.withColumn("city", city_key("source_location")).join(cities, "city", "left_semi")


def city_terms(spark: SparkSession, tables_dir: str, most: int = 10) -> DataFrame:
    """The terms that most set each Swiss city's tweets apart.

    A term scores by the posts of the city that hold it, times the log of how much more often the city's posts
    hold it than all posts do. Stop words of every language are left out, and so are posts that hold
    nothing else.
    """
    posts = in_swiss_cities(spark, tables_dir, tweets(spark, tables_dir, keyed=True))
    words = read_table(spark, tables_dir, "stopword_list").select(F.col("word").alias("term"))
    rows = cut_lineage(posts.select(*POST_KEY, "city", F.explode(F.array_distinct(terms("main"))).alias("term"))
                       .join(words, "term", "left_anti"))
    sizes = rows.groupBy(*POST_KEY, "city").agg(F.lit(1).alias("one")).groupBy("city").agg(F.count("*").alias("n_c"))
    here = rows.groupBy("city", "term").agg(F.count("*").alias("posts"))
    everywhere = here.groupBy("term").agg(F.sum("posts").alias("n_t"))
    total = sizes.agg(F.sum("n_c")).first()[0] or 0
    lift = F.col("posts").cast("double") * F.lit(total) / (F.col("n_c").cast("double") * F.col("n_t"))
    scored = here.join(sizes, "city").join(everywhere, "term").select(
        "city", "term", "posts", F.round(F.col("posts") * F.ln(lift), 9).alias("score")).where(F.col("score") > 0)
    rank = F.row_number().over(Window.partitionBy("city").orderBy(F.desc("score"), F.desc("posts"), "term"))
    return scored.withColumn("rank", rank.cast("int")).where(F.col("rank") <= most).select(
        "city", "rank", "term", "posts", "score")


def compare_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading sentiment of each Swiss city and language by supplied labels and by both trained models, and how
    many unclassified posts the models label alike."""
    labelled = CL.posts(spark, tables_dir).where(F.col("sentiment").isin(*CL.LABELS))
    swiss = cut_lineage(in_swiss_cities(spark, tables_dir, labelled).select(
        *POST_KEY, "lang", "city", "sentiment", terms("main").alias("terms")))
    neutral = swiss.where(F.col("sentiment") == "NEUTRAL")
    keep = [*POST_KEY, "lang", "city"]
    multinomial = NB.score_multinomial(neutral, CL.fit_multinomial_nb(spark, tables_dir), keep).select(
        *keep, F.when(F.col("known"), F.col("predicted")).alias("multinomial"))
    presence = NB.predict_bernoulli(neutral, cut_lineage(CL.bernoulli_model(spark, tables_dir)), keep).select(
        *POST_KEY, F.col("predicted").alias("presence"))
    both = multinomial.join(presence, POST_KEY).select("lang", "city", F.lit("NEUTRAL").alias("supplied"),
                                                       "multinomial", "presence")
    polar = swiss.where(F.col("sentiment") != "NEUTRAL").select(
        "lang", "city", *[F.col("sentiment").alias(m) for m in ("supplied", "multinomial", "presence")])
    given = F.col("supplied") == "NEUTRAL"

    def leader(method: str):
        good, bad = F.count_if(F.col(method) == "POSITIVE"), F.count_if(F.col(method) == "NEGATIVE")
        return F.when(good > bad, "POSITIVE").when(bad > 0, "NEGATIVE").alias(method)

    return polar.unionByName(both).groupBy("lang", "city").agg(
        *[leader(m) for m in ("supplied", "multinomial", "presence")],
        F.count_if(given & F.col("multinomial").isNotNull() & F.col("presence").isNotNull()).alias("relabelled"),
        F.count_if(given & (F.col("multinomial") == F.col("presence"))).alias("same"))
