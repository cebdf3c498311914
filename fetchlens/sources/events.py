"""Readers for the event log and the segment rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fetchlens.schema import (
    AGENT_LOG,
    CONNECTION_CHANGES_SCHEMA,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    RAW_EVENT_SCHEMA,
    RESULT_ROWS_SCHEMA,
    SEGMENT_RULES_SCHEMA,
    EventLog,
)


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    # A timestamp without time zone holds the same wall-clock values in UTC.
    if isinstance(declared, T.TimestampType) and isinstance(found, T.TimestampNTZType):
        return True
    return found == declared


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise ``SchemaMismatch`` unless ``found`` has exactly the declared columns and types."""
    found_types = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found_types:
            problems.append(f"missing column {field.name}")
        elif not _same_type(found_types[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {found_types[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    extra = set(found_types) - {f.name for f in declared.fields}
    if extra:
        problems.append("unexpected columns " + ", ".join(sorted(extra)))
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


# What a column reads as where its file lacks it; no event holds these values.
ABSENT = {T.LongType(): "-9223372036854775808L", T.IntegerType(): "-2147483648", T.StringType(): "'<absent column>'",
          T.TimestampType(): "TIMESTAMP '0001-01-01 00:00:00 UTC'"}


def read_declared(spark: SparkSession, path: str, schema: T.StructType, what: str, every_file: bool = False) -> DataFrame:
    """Read Parquet under a declared schema, which one file of the table is checked against.

    With ``every_file`` the job that reads the rows also fails at the first file
    that lacks a column, which would otherwise read as null.  No file is opened
    twice for it.  A column of a wrong type fails in either case.
    """
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, what)
    if not every_file:
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    marked = [T.StructField(f.name, df.schema[f.name].dataType, True,
                            {"EXISTS_DEFAULT": ABSENT[f.dataType], "CURRENT_DEFAULT": "NULL"}) for f in schema.fields]
    df = spark.read.schema(T.StructType(marked)).parquet(path)

    def present(f: T.StructField) -> Column:
        value, lacks = F.col(f.name).cast(f.dataType), F.lit(f"{what}: missing column {f.name} in ")
        absent = value == F.expr(ABSENT[f.dataType])
        return F.when(absent, F.raise_error(F.concat(lacks, "_metadata.file_path"))).otherwise(value).alias(f.name)

    return df.select([present(f) for f in schema.fields])


def clean_events(raw: DataFrame, log: EventLog = AGENT_LOG) -> DataFrame:
    """The events of any log under the clean column names; values stay unchanged.

    Times without a zone are read as UTC.  Columns that the log lacks are null,
    except the vendor connection: without one, each user counts as a connection.
    """

    def column(f: T.StructField) -> Column:
        if f.name not in log.columns:
            return F.lit("" if f.name == "provider_id" else None).cast(f.dataType)
        value = F.col(log.columns[f.name])
        if isinstance(raw.schema[log.columns[f.name]].dataType, T.TimestampNTZType):
            value = F.convert_timezone(F.lit("UTC"), F.current_timezone(), value).cast(f.dataType)
        return value

    return raw.select([column(f).alias(f.name) for f in EVENT_SCHEMA.fields])


def read_events(spark: SparkSession, path: str, every_file: bool = False) -> DataFrame:
    """The event log at ``path`` under the declared schema, with clean column names."""
    return clean_events(read_declared(spark, path, RAW_EVENT_SCHEMA, "agent events", every_file))


def read_clean_events(spark: SparkSession, path: str) -> DataFrame:
    """A clean events table written by the ingest job, without its partition column."""
    return spark.read.parquet(path).select(EVENT_COLUMNS)


def read_segment_rules(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, SEGMENT_RULES_SCHEMA, "segment rules")


def read_result_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows a warehouse returned: a row number and one JSON object per row."""
    return read_declared(spark, path, RESULT_ROWS_SCHEMA, "result rows")


def read_connection_changes(spark: SparkSession, path: str) -> DataFrame:
    """The log of connected vendors and replaced credentials."""
    return read_declared(spark, path, CONNECTION_CHANGES_SCHEMA, "connection changes")
