"""Reference SQL (DuckDB dialect) stating what several jobs return, over views named after the
project tables. The test suite compares the Spark jobs with these statements.

Shared common-table expressions live in their own files and are spliced in where a statement
contains ``/*name*/``.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    text = (_DIR / f"{name}.sql").read_text()
    return re.sub(r"/\*(\w+)\*/", lambda m: (_DIR / f"{m.group(1)}.sql").read_text().strip(), text)


def available() -> list[str]:
    fragments = {"parsed_counts", "swiss_gazetteer", "flagship_cleaned", "tweet_rows", "harvest_rows", "fr_de_posts", "multinomial_model", "bernoulli_model", "filtered_tokens"}
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem not in fragments)
