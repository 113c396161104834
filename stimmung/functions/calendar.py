"""Calendar fields. Harvests carry their date only in file names such as
``april/harvest_twitter_data_01-04_0.json``: day ``01``, month ``04``, part ``0``.
The year is never stored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names in calendar order; month numbers are positions 1..12.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

# Base name of a harvest file: harvest_{source}_data_{DD}-{MM}_{n}.json
HARVEST_BASE_PATTERN = r"^harvest_([A-Za-z]+)_data_(\d{1,2})-(\d{1,2})_(\d+)\.json$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_name(month_num: str | Column) -> Column:
    """Month number 1..12 to its lower-case English name; anything else gives null."""
    return F.try_element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), _col(month_num).cast("int"))


def month_number(name: str | Column) -> Column:
    """Lower-case English month name to 1..12; unknown names give null."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), _col(name)).cast("int")
    return F.when(pos > 0, pos)


def month_label(month_num: str | Column) -> Column:
    """Three-letter label of a month, e.g. ``Apr``."""
    return F.initcap(F.substring(month_name(month_num), 1, 3))


def base_name(path: str | Column) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def harvest_file_fields(file_name: str | Column) -> dict[str, Column]:
    """Columns derived from a harvest file path ``{folder}/harvest_{source}_data_{DD}-{MM}_{n}.json``.

    The day and month come from the base name, never from the folder: files delivered late
    sit in the next month's folder but belong to the month in their name.
    """
    fn = _col(file_name)
    base = base_name(fn)
    month_num = F.regexp_extract(base, HARVEST_BASE_PATTERN, 3).try_cast("int")
    return {
        "source": F.regexp_extract(base, HARVEST_BASE_PATTERN, 1),
        "folder": F.substring_index(fn, "/", 1),
        "month_num": month_num,
        "month": month_name(month_num),
        "day": F.regexp_extract(base, HARVEST_BASE_PATTERN, 2).try_cast("int"),
        "file_part": F.regexp_extract(base, HARVEST_BASE_PATTERN, 4).try_cast("int"),
    }


def folder_month(path: str | Column) -> Column:
    """The month folder a file was delivered to: the path segment before the base name."""
    fn = _col(path)
    return F.substring_index(F.substring_index(fn, "/", -2), "/", 1)


def is_late_delivery(file_name: str | Column) -> Column:
    """True when the folder's month differs from the month in the base name."""
    f = harvest_file_fields(file_name)
    return ~F.coalesce(folder_month(file_name) == f["month"], F.lit(False))
