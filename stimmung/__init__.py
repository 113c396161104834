"""stimmung: sentiment by place, month and language in social-media posts, as Spark jobs.

The package is organised the way a Spark data team would keep such jobs:

* ``functions``  -- Column builders (city keys, calendar fields, text patterns, map styling).
* ``sources``    -- readers and writers: project tables, daily JSON harvests, count files.
* ``operators``  -- DataFrame -> DataFrame steps (counting, profiling, places, text, models, maps).
* ``plans``      -- end-to-end jobs taking ``(spark, tables_dir)`` and returning a DataFrame.
* ``streaming``  -- Structured Streaming forms of the daily ingestion and running counts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
