"""Place keys and map styling as Column expressions.

A free-text user location is reduced to a *city key*: every run of characters outside the
allowed letters becomes one space, the text before the first space is kept and lower-cased.
The key is lossy on purpose (``St. Gallen`` gives ``st``); names that share a key meet again
through shared coordinates on the map.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters a city key may hold: ASCII letters plus the accented letters of Swiss place names.
CITY_KEY_LETTERS = "áâçàéèa-zA-ZÖöÜüÄä"
CITY_KEY_SEPARATORS = f"[^{CITY_KEY_LETTERS}]+"
# The dotted variant also keeps periods, so ``St.Moritz`` stays ``st.moritz``.
DOTTED_KEY_SEPARATORS = f"[^.{CITY_KEY_LETTERS}]+"

# Marker colours by sentiment label.
SENTIMENT_COLOURS = {"NEUTRAL": "blue", "POSITIVE": "green", "NEGATIVE": "red"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def city_key(location: str | Column) -> Column:
    """City key of a raw location. Null stays null; a leading digit gives an empty key."""
    spaced = F.regexp_replace(_col(location), CITY_KEY_SEPARATORS, " ")
    return F.lower(F.substring_index(spaced, " ", 1))


def city_key_dotted(location: str | Column) -> Column:
    """Dotted city key: periods are kept, and ``'. '`` is turned into a space before splitting."""
    spaced = F.regexp_replace(_col(location), DOTTED_KEY_SEPARATORS, " ")
    spaced = F.replace(spaced, F.lit(". "), F.lit(" "))
    return F.lower(F.substring_index(spaced, " ", 1))


def strip_text(c: str | Column) -> Column:
    """Strip surrounding Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def address_country(address: str | Column, position: int = -3) -> Column:
    """Comma field of an address counted from the end (third from last by default), stripped.

    Null when the address is null or has too few fields.
    """
    return strip_text(F.try_element_at(F.split(_col(address), ","), F.lit(position)))


def distance_km(lat_a: str | Column, lon_a: str | Column, lat_b: str | Column, lon_b: str | Column) -> Column:
    """Great-circle distance of two positions in degrees, on a sphere of radius 6371 km (haversine)."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(_col(c)) for c in (lat_a, lon_a, lat_b, lon_b))
    half = (F.pow(F.sin((lat_b - lat_a) / 2), F.lit(2.0))
            + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), F.lit(2.0)))
    return 2 * 6371.0 * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def display_name(key: str | Column) -> Column:
    """Title-case a key: upper-case the first letter of every run of letters, lower-case the rest.

    ``st.moritz`` gives ``St.Moritz`` where ``initcap`` would give ``St.moritz``.
    """
    c = _col(key)
    # Split into alternating letter / non-letter runs, capitalise each run, join back.
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    titled = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
    )
    return F.when(c.isNotNull(), F.array_join(titled, ""))


def sentiment_colour(sentiment: str | Column) -> Column:
    """NEUTRAL blue, POSITIVE green, NEGATIVE red, anything else black."""
    s = _col(sentiment)
    expr = F.when(s == "NEUTRAL", "blue").when(s == "POSITIVE", "green").when(s == "NEGATIVE", "red")
    return expr.otherwise("black")


def marker_radius(count: str | Column, divisor: float) -> Column:
    """Marker radius: the count divided by a fixed divisor (1, 5 or 10 on the maps)."""
    return _col(count).cast("double") / F.lit(float(divisor))


def ratio_band(ratio: str | Column) -> Column:
    """``red`` up to 0.33, ``orange`` up to 0.66, else ``green``; a null ratio stays null."""
    r = _col(ratio)
    return F.when(r <= 0.33, "red").when(r <= 0.66, "orange").when(r.isNotNull(), "green")


def percent_positive(ratio: str | Column) -> Column:
    """Whole percent, rounded half up."""
    return F.floor(_col(ratio) * 100 + 0.5).cast("int")


def marker_caption(name: str | Column, count: str | Column, sentiment: str | Column) -> Column:
    """Plain-text marker label such as ``Zürich: 12 positive``."""
    return F.format_string("%s: %d %s", _col(name), _col(count).cast("long"), F.lower(_col(sentiment)))
