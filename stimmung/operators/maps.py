"""Map data: monthly markers, grid cells per zoom, greedy pixel clusters and nested payloads.

Nested exports (one JSON document per month, or one keyed by city) are built only after
aggregation, where their size is bounded by the number of cities; the flat tables stay the
main output.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stimmung.functions.places import percent_positive, ratio_band

ZOOMS = tuple(range(8, 16))
CELL_PX = 80
TILE_PX = 256


def positive_share(df: DataFrame, keys: Sequence[str], count: str = "count") -> DataFrame:
    """Per group: summed POSITIVE and NEGATIVE counts, total, ratio, colour band and percent."""
    pos = F.coalesce(F.sum(F.when(F.col("sentiment") == "POSITIVE", F.col(count))), F.lit(0)).cast("long")
    neg = F.coalesce(F.sum(F.when(F.col("sentiment") == "NEGATIVE", F.col(count))), F.lit(0)).cast("long")
    agg = df.groupBy(*keys).agg(pos.alias("positive"), neg.alias("negative"))
    agg = agg.withColumn("total", F.col("positive") + F.col("negative"))
    agg = agg.withColumn("ratio", F.try_divide(F.col("positive").cast("double"), F.col("total").cast("double")))
    return agg.select(*keys, "positive", "negative", "total", "ratio",
                      ratio_band("ratio").alias("band"), percent_positive("ratio").alias("percent"))


def monthly_markers(winners: DataFrame) -> DataFrame:
    """Sum winner counts over languages per month, city and sentiment, so a city can carry both
    POSITIVE and NEGATIVE in a month."""
    return (winners.groupBy("month_num", "city", "sentiment")
            .agg(F.sum("count").alias("count"), F.first("latitude").alias("latitude"),
                 F.first("longitude").alias("longitude")))


def slice_month(markers: DataFrame, month_num: int) -> DataFrame:
    """The markers of one month (1 to 10 on the map's slider)."""
    return markers.where(F.col("month_num") == month_num)


def cell_columns(zoom: Column, latitude: Column, longitude: Column, cell_px: int = CELL_PX) -> dict[str, Column]:
    """Web-Mercator grid cell of ``cell_px`` screen pixels at ``zoom``."""
    k = F.lit(float(TILE_PX)) * F.pow(F.lit(2.0), zoom.cast("double")) / F.lit(float(cell_px))
    x = F.floor(k * (longitude + F.lit(180.0)) / F.lit(360.0))
    merc = F.ln(F.tan(F.lit(math.pi / 4) + latitude * F.lit(math.pi) / F.lit(360.0)))
    y = F.floor(k * (F.lit(1.0) - merc / F.lit(math.pi)) / F.lit(2.0))
    return {"cell_x": x.cast("long"), "cell_y": y.cast("long")}


def grid_clusters(markers: DataFrame, zooms: Sequence[int] = ZOOMS, cell_px: int = CELL_PX) -> DataFrame:
    """Group markers into fixed screen-pixel cells for every zoom level.

    One row per ``month_num, zoom, cell_x, cell_y``: markers, total, positive, ratio, band and
    percent. Every zoom sees every marker, so the monthly total is the same at each zoom.
    """
    z = markers.withColumn("zoom", F.explode(F.array(*[F.lit(int(v)) for v in zooms])))
    z = z.withColumns(cell_columns(F.col("zoom"), F.col("latitude"), F.col("longitude"), cell_px))
    agg = z.groupBy("month_num", "zoom", "cell_x", "cell_y").agg(
        F.count("*").alias("markers"),
        F.sum("count").alias("total"),
        F.coalesce(F.sum(F.when(F.col("sentiment") == "POSITIVE", F.col("count"))), F.lit(0)).alias("positive"),
    )
    agg = agg.withColumn("ratio", F.try_divide(F.col("positive").cast("double"), F.col("total").cast("double")))
    return agg.select("month_num", "zoom", "cell_x", "cell_y", "markers", "total", "positive", "ratio",
                      ratio_band("ratio").alias("band"), percent_positive("ratio").alias("percent"))


GREEDY_SCHEMA = ("month_num int, zoom int, cluster int, latitude double, longitude double, "
                 "markers long, total long, positive long")


def _pixel_xy(lat: np.ndarray, lon: np.ndarray, zoom: int) -> tuple[np.ndarray, np.ndarray]:
    scale = TILE_PX * 2.0 ** zoom
    x = scale * (lon + 180.0) / 360.0
    y = scale * (1.0 - np.log(np.tan(np.pi / 4 + np.radians(lat) / 2)) / np.pi) / 2.0
    return x, y


def _greedy_group(pdf: pd.DataFrame, radius_px: float) -> pd.DataFrame:
    """Greedy clustering of one month at one zoom: markers in decreasing count order join the
    first cluster whose seed lies within ``radius_px``, else seed a new cluster. Seeds are kept
    in a pixel grid of ``radius_px`` cells so each marker checks at most nine cells."""
    pdf = pdf.sort_values(["count", "city", "sentiment"], ascending=[False, True, True], kind="mergesort")
    zoom = int(pdf["zoom"].iloc[0])
    xs, ys = _pixel_xy(pdf["latitude"].to_numpy(float), pdf["longitude"].to_numpy(float), zoom)
    grid: dict[tuple[int, int], list[int]] = {}
    seeds_x: list[float] = []
    seeds_y: list[float] = []
    assign = np.empty(len(pdf), dtype=np.int64)
    r2 = radius_px * radius_px
    for i, (x, y) in enumerate(zip(xs, ys)):
        gx, gy = int(x // radius_px), int(y // radius_px)
        best, best_d = -1, r2
        for dx in (-1, 0, 1):
            for dy in (-1, 0, 1):
                for c in grid.get((gx + dx, gy + dy), ()):
                    d = (seeds_x[c] - x) ** 2 + (seeds_y[c] - y) ** 2
                    if d <= best_d and (best < 0 or d < best_d or c < best):
                        best, best_d = c, d
        if best < 0:
            best = len(seeds_x)
            seeds_x.append(x)
            seeds_y.append(y)
            grid.setdefault((gx, gy), []).append(best)
        assign[i] = best
    pdf = pdf.assign(cluster=assign, pos=np.where(pdf["sentiment"] == "POSITIVE", pdf["count"], 0))
    seeds = pdf.groupby("cluster", sort=True).head(1).set_index("cluster")
    agg = pdf.groupby("cluster", sort=True).agg(markers=("city", "size"), total=("count", "sum"),
                                               positive=("pos", "sum"))
    return pd.DataFrame({
        "month_num": int(pdf["month_num"].iloc[0]), "zoom": zoom, "cluster": agg.index.astype("int32"),
        "latitude": seeds.loc[agg.index, "latitude"].to_numpy(float),
        "longitude": seeds.loc[agg.index, "longitude"].to_numpy(float),
        "markers": agg["markers"].to_numpy("int64"), "total": agg["total"].to_numpy("int64"),
        "positive": agg["positive"].to_numpy("int64"),
    })


def greedy_clusters(markers: DataFrame, zooms: Sequence[int] = ZOOMS, radius_px: float = CELL_PX) -> DataFrame:
    """Greedy pixel-radius clusters per month and zoom, with the positive share per cluster.

    One group holds the markers of one month, at most two per mapped city, so its size is
    bounded by the gazetteer rather than by the posts.
    """
    z = markers.select("month_num", "city", "sentiment", F.col("count").cast("long"), "latitude", "longitude")
    z = z.withColumn("zoom", F.explode(F.array(*[F.lit(int(v)) for v in zooms])))
    out = z.groupBy("month_num", "zoom").applyInPandas(lambda p: _greedy_group(p, radius_px), GREEDY_SCHEMA)
    out = out.withColumn("ratio", F.try_divide(F.col("positive").cast("double"), F.col("total").cast("double")))
    return out.withColumns({"band": ratio_band("ratio"), "percent": percent_positive("ratio")})


def _nested_cities(markers: DataFrame) -> DataFrame:
    """Per month, the map city -> sentiment -> (count, latitude, longitude)."""
    per_city = markers.groupBy("month_num", "city").agg(
        F.map_from_entries(F.collect_list(F.struct(
            "sentiment", F.struct(F.col("count").cast("long").alias("count"), "latitude", "longitude")))).alias("m"))
    return per_city.groupBy(F.col("month_num").cast("int")).agg(
        F.map_from_entries(F.collect_list(F.struct("city", "m"))).alias("cities"))


def nest_month_payload(markers: DataFrame) -> DataFrame:
    """One JSON document per month: city -> sentiment -> {count, latitude, longitude}."""
    return _nested_cities(markers).select("month_num", F.to_json("cities").alias("payload"))


def month_keyed_document(markers: DataFrame) -> DataFrame:
    """All months as one JSON object, keyed by month number: the map's data file. Its size is bounded by the
    mapped cities and months."""
    months = _nested_cities(markers).select(F.struct(F.col("month_num").cast("string").alias("m"), "cities").alias("e"))
    return months.agg(F.to_json(F.map_from_entries(F.collect_list("e"))).alias("payload"))


def city_keyed_document(summary: DataFrame) -> DataFrame:
    """One JSON object keyed by city: {sentiment, count, latitude, longitude, country}."""
    entries = summary.select(F.struct(
        "city", F.struct("sentiment", F.col("count").cast("long").alias("count"), "latitude", "longitude",
                         "country")).alias("e"))
    doc = entries.agg(F.map_from_entries(F.collect_list("e")).alias("payload"))
    return doc.select(F.to_json("payload").alias("payload"))
