"""Strict reading of JSON Lines files: every line is one object, or the load fails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

STRICT = {"mode": "FAILFAST", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n")


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One row per line of the file or folder ``path``, with the fields of ``schema``.

    Other fields are ignored, and a field that is null or left out is NULL. A text field that holds an object or array
    gets its JSON text. Reading fails on a line that isn't exactly one JSON object (also on a blank one) and on a value
    that doesn't fit its field.
    """
    # As an array of its own, a line with anything before or after the object no longer parses as one element.
    parsed = _lines(spark, path).select(
        F.from_json(F.concat(F.lit("["), "value", F.lit("]")), ArrayType(schema), STRICT).alias("objects"))
    one = (F.size("objects") == 1) & F.get("objects", F.lit(0)).isNotNull()
    wrong = F.raise_error(F.lit(f"a line of {path} is not one JSON object")).cast(schema)
    return parsed.select(F.when(one, F.get("objects", F.lit(0))).otherwise(wrong).alias("line")).select("line.*")


def absent_fields(spark: SparkSession, path: str, fields: list[str]) -> list[str]:
    """Those of ``fields`` that no line of the file names."""
    named = _lines(spark, path).select(F.explode(F.json_object_keys("value")).alias("field")) \
        .where(F.col("field").isin(fields)).distinct().collect()
    return sorted(set(fields) - {r["field"] for r in named})
