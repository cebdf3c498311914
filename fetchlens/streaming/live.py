"""Result tables kept current while events keep arriving.

Events are read with Structured Streaming from a folder that the loader
keeps adding Parquet files to, oldest first.  Every micro-batch is applied to
the same stored tables as the daily incremental jobs (``DailyState``), so a
late event updates or retracts earlier results instead of only adding to
them: a late completion can replace a winner, move a thread to another day,
or merge two login sessions.

Why ``foreachBatch`` rather than a streaming aggregation: the outcome and
session tables aggregate *over the winners* of threads, and a winner can be
replaced at any time.  Spark's streaming aggregations can only append or
update their own groups; they cannot retract a row from one group and add it
to another.  The stored tables can, and they need no watermark, so events
that arrive weeks late are still counted.

Exactly once: the stream's checkpoint records which files each micro-batch
read, and the stored tables record which micro-batches they applied.  A
micro-batch replayed after a failure has the same id and is skipped, and a
repeated delivery of an event changes no winner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fetchlens.functions.arith import utc_date
from fetchlens.plans.incremental import OUTCOME_TABLES, SESSION_TABLES, DailyState
from fetchlens.schema import RAW_EVENT_SCHEMA
from fetchlens.sources.events import clean_events


def read_event_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Raw events arriving as Parquet files in ``source_dir``, under the declared schema, oldest first."""
    raw = (
        spark.readStream.schema(RAW_EVENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )
    return clean_events(raw)


def apply_stream(
    events: DataFrame,
    state: DailyState,
    checkpoint_dir: str,
    tables: Sequence[str],
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a query that applies every micro-batch of ``events`` to the stored tables.

    With ``available_now`` the query reads what has arrived, applies it in
    order and stops; otherwise it runs on a ``processing_time`` trigger.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        first = batch.agg(F.min(utc_date("ingested_at")).alias("d")).collect()[0].d
        if first is None:
            return
        state.apply(int(batch_id), first.isoformat(), batch, tables)

    writer = events.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_caught_up(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    tables: Sequence[str],
    files_per_batch: int = 1,
    **state_args,
) -> DailyState:
    """Apply all events that have arrived in ``source_dir`` and return the stored state."""
    state = DailyState(spark, state_dir, **state_args)
    query = apply_stream(
        read_event_stream(spark, source_dir, files_per_batch), state, f"{state_dir}/_stream", tables
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return state


def live_thread_status(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Final thread status over every event that has arrived so far."""
    return run_until_caught_up(spark, source_dir, state_dir, ["threads_a"], files_per_batch).thread_status()


def live_outcome_rates(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Daily outcome rates over every event that has arrived so far."""
    return run_until_caught_up(spark, source_dir, state_dir, OUTCOME_TABLES, files_per_batch).outcome_rates()


def live_session_stats(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Session statistics over every event that has arrived so far."""
    return run_until_caught_up(spark, source_dir, state_dir, SESSION_TABLES, files_per_batch).session_stats()
