"""Column builders. Every function here returns a ``pyspark.sql.Column`` built from
JVM-side expressions only, so it stays inside whole-stage code generation."""
