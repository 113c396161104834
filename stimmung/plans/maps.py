"""Jobs that prepare the browser maps: markers, clusters, payloads and city exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stimmung.functions.calendar import month_label
from stimmung.functions.places import marker_caption, marker_radius
from stimmung.operators import maps as M
from stimmung.plans.places import city_month_sentiment_frame, city_summary
from stimmung.session import cut_lineage, scratch_path
from stimmung.sources import sinks


def map_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly markers: each city's winning counts summed across languages, with coordinates."""
    return M.monthly_markers(city_month_sentiment_frame(spark, tables_dir))


def map_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly markers grouped into 80-pixel grid cells for zoom levels 8 to 15."""
    return M.grid_clusters(map_markers(spark, tables_dir))


def greedy_marker_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly markers clustered greedily within 80 screen pixels per zoom, as the browser map does."""
    return M.greedy_clusters(map_markers(spark, tables_dir))


def map_payload(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One nested JSON document per month for the browser map, which reads them from one text file: a single
    JSON object keyed by month number."""
    markers = cut_lineage(map_markers(spark, tables_dir))
    sinks.write_text(M.month_keyed_document(markers), out or scratch_path(spark, "map-payload"), "payload")
    return M.nest_month_payload(markers)


def map_month_view(spark: SparkSession, tables_dir: str, month_num: int = 8) -> DataFrame:
    """What the map shows while its slider stands on one month: each marker with its icon, colour, title and
    hover text."""
    m = M.slice_month(map_markers(spark, tables_dir), month_num)
    good = F.col("sentiment") == "POSITIVE"
    return m.select(
        month_label("month_num").alias("month_label"), "city", "sentiment",
        F.concat(F.upper(F.substring("city", 1, 1)), F.substr("city", F.lit(2))).alias("title"),
        F.col("count").cast("long").alias("count"), "latitude", "longitude",
        F.when(good, "plus").otherwise("minus").alias("icon"),
        F.when(good, "green").otherwise("darkred").alias("colour"),
        F.concat_ws(" ", F.col("count").cast("long").cast("string"), F.lower("sentiment"), F.lit("tweets")).alias("hover"))


def city_keyed_json(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The whole-period city summary of supplied counts as one JSON object keyed by city,
    also written as a text file."""
    summary = city_summary(spark, tables_dir).where(F.col("method") == "given")
    doc = cut_lineage(M.city_keyed_document(summary))
    sinks.write_text(doc, out or scratch_path(spark, "city-keyed-json"), "payload")
    return doc


def city_markers(spark: SparkSession, tables_dir: str, divisor: float = 10) -> DataFrame:
    """Marker attributes of the whole-period city map: colour, radius and caption."""
    s = city_summary(spark, tables_dir)
    return s.select("method", "city", "display_name", "colour",
                    marker_radius("count", divisor).alias("radius"),
                    marker_caption("display_name", "count", "sentiment").alias("caption"))

