"""Load raw status events into a clean events table, once per event.

The raw log can hold an event twice when it was delivered twice; such rows
are identical.  The clean table keeps every distinct row exactly once and
changes no value: only ``task_completion_status`` and ``createdAt`` are
renamed to ``status`` and ``created_at``.

The table is partitioned by the UTC day of ``ingested_at``, so that a job over
one load day reads that day's files only.  Rows are range-partitioned on
``(ingested_at, event_id)`` before deduplication: copies of an event share
both values and so meet in one task, the deduplication needs no second
shuffle, and every task writes files for only one or two days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fetchlens.config import run_dir, table_path
from fetchlens.functions.arith import utc_date
from fetchlens.schema import EVENT_COLUMNS
from fetchlens.sources.events import read_clean_events, read_events

PARTITION_COLUMN = "ingest_date"


def deduplicated_events(events: DataFrame) -> DataFrame:
    """Clean events, each distinct row once, with the ``ingest_date`` partition column."""
    return (
        events.withColumn(PARTITION_COLUMN, utc_date("ingested_at"))
        .repartitionByRange("ingested_at", "event_id")
        .distinct()
    )


def ingest_events(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Read the raw log under its declared schema and (re)write the clean table.

    The job fails if any file of the log lacks a column.  The write replaces the
    whole table.  A stop during it can leave no table or a part of one, without
    the ``_SUCCESS`` marker; running the job again leaves every event exactly once.
    """
    clean = deduplicated_events(read_events(spark, source_path, every_file=True))
    (
        clean.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(PARTITION_COLUMN)
        .parquet(target_path)
    )


def event_ingest(spark: SparkSession, tables_dir: str, target_path: str | None = None) -> DataFrame:
    """Ingest ``agent_events`` of ``tables_dir`` and return the clean table as stored."""
    target = target_path or f"{run_dir(spark, 'event_ingest')}/events"
    ingest_events(spark, table_path(tables_dir, "agent_events"), target)
    return read_clean_events(spark, target).select(EVENT_COLUMNS)
