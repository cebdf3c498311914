"""Compact records as JSON Lines for the dashboard.

Every record becomes one JSON object with its keys in column order, NULL
fields written as ``null`` rather than left out, and no white space.  Dates
are ``YYYY-MM-DD`` strings.  Executors write the lines in parallel; nothing
passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def to_json_lines(records: DataFrame) -> DataFrame:
    """One ``json`` string column holding each record as a JSON object."""
    return records.select(F.to_json(F.struct(*records.columns), JSON_OPTIONS).alias("json"))


def write_json_lines(records: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the records as JSON Lines files under ``path``.

    The output commit is atomic per job, so a rerun after a failure replaces
    a partial result instead of adding to it.
    """
    to_json_lines(records).write.mode(mode).text(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines written by ``write_json_lines`` back under a schema."""
    return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").json(path)
