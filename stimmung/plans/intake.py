"""Taking in raw harvest lines without trusting them: broken lines are set aside, and what the schema does not declare
is kept and reported."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stimmung.plans.extract import project_source
from stimmung.schemas import harvest_record
from stimmung.session import scratch_path
from stimmung.sources.tables import SOURCES


def take_in_lines(lines: DataFrame, out: str | None = None, sources=SOURCES) -> DataFrame:
    """Sort raw ``lines (source, file_name, line)`` into two tables below ``out`` and report what was wrong.

    ``quarantine`` gets every line that is no complete JSON object, with its file; ``posts`` gets all others, by source and
    month, with the values of undeclared fields as JSON in the map ``undeclared``. The report has one row per source,
    problem (``broken`` or ``undeclared``), dotted field name and type found, with the lines and files concerned."""
    spark = lines.sparkSession
    out = out or scratch_path(spark, "intake")
    read = lines.withColumn("record", F.try_parse_json("line"))
    whole = F.coalesce(F.schema_of_variant("record").startswith("OBJECT"), F.lit(False))
    broken = read.where(~whole).select("source", "file_name", "line")
    broken.write.partitionBy("source").parquet(f"{out}/quarantine")
    for source in sources:
        posts = _posts(read.where(whole & (F.col("source") == source)), source)
        posts.write.mode("append").partitionBy("source", "month_num").parquet(f"{out}/posts")
    return intake_report(spark, out, broken.schema)


def _posts(records: DataFrame, source: str) -> DataFrame:
    schema = harvest_record(source)
    parsed = records.select("file_name", F.from_json("line", schema).alias("post"), _undeclared(schema).alias("undeclared"))
    flat = parsed.select("post._id", "post._source", "file_name", "undeclared")
    return project_source(flat, source, also=("file_name", "undeclared"))


def _undeclared(schema: T.StructType, path: str = "") -> Column:
    """The fields of ``record`` that ``schema`` lacks, at any level that it declares: dotted name to value as JSON."""
    names = ", ".join(f"'{name}'" for name in schema.fieldNames())
    fields = f"try_variant_get(record, '${path}', 'map<string, variant>')"
    dotted = f"'{path[1:]}.'" if path else "''"
    here = F.expr(f"transform_values(transform_keys(map_filter({fields}, (k, v) -> k not in ({names})), "
                  f"(k, v) -> concat({dotted}, k)), (k, v) -> to_json(v))")
    none = F.create_map().cast("map<string,string>")
    inner = [_undeclared(f.dataType, f"{path}.{f.name}") for f in schema if isinstance(f.dataType, T.StructType)]
    return F.map_concat(F.coalesce(here, none), *inner)


def intake_report(spark: SparkSession, out: str, quarantined: T.StructType) -> DataFrame:
    """What the tables below ``out`` say was wrong. Objects are followed down to the values they hold."""
    counts = [F.count("*").alias("lines"), F.countDistinct("file_name").alias("files")]
    nothing = F.lit(None).cast("string")
    broken = (spark.read.schema(quarantined).parquet(f"{out}/quarantine").groupBy("source").agg(*counts)
              .select("source", F.lit("broken").alias("problem"), nothing.alias("field"), nothing.alias("type"), "lines", "files"))
    posts = spark.read.schema("source string, file_name string, undeclared map<string,string>").parquet(f"{out}/posts")
    open_fields = posts.select("source", "file_name", F.explode("undeclared").alias("field", "value"))
    levels = []
    while True:
        typed = open_fields.withColumn("type", F.schema_of_variant(F.parse_json("value")))
        is_object = F.col("type").startswith("OBJECT")
        levels.append(typed.where(~is_object))
        objects = typed.where(is_object)
        if objects.isEmpty():
            break
        inner = F.expr("transform_values(cast(parse_json(value) as map<string, variant>), (k, v) -> to_json(v))")
        open_fields = objects.select("source", "file_name", F.col("field").alias("outer"), F.explode(inner).alias("key", "value")).select(
            "source", "file_name", F.concat_ws(".", "outer", "key").alias("field"), "value")
    kind = (F.when(F.col("type") == "STRING", "string").when(F.col("type") == "BOOLEAN", "boolean")
            .when(F.col("type") == "VOID", "null").when(F.col("type").startswith("ARRAY"), "array").otherwise("number"))
    found = reduce(DataFrame.unionByName, levels).groupBy("source", "field", kind.alias("type")).agg(*counts)
    return broken.unionByName(found.withColumn("problem", F.lit("undeclared")))
