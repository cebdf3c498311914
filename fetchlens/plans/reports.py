"""Reports on why fetches fail, how long logins last, and what late or misspelt events change.

Like the batch jobs, every function takes a session and the folder that holds
the tables, and composes operators.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchlens.config import run_dir, table_path
from fetchlens.operators import (
    concurrency,
    failures,
    forecast,
    reconcile,
    repair,
    restatements,
    retention,
    session_life,
    sessions,
    threads,
    vendors,
)
from fetchlens.plans import batch
from fetchlens.plans.ingest import deduplicated_events
from fetchlens.schema import AGENT_LOG, EVENT_COLUMNS, EventLog
from fetchlens.sources.events import clean_events, read_connection_changes, read_result_rows
from fetchlens.sources.result_rows import daily_outcomes

# The log of a shop: an error breaks a user's session as a login prompt does, a purchase shows that it works.
SHOP_LOG = EventLog(
    columns={"thread_id": "event_id", "user_id": "user_id", "created_at": "ts", "status": "event_type"},
    success=("purchase",),
    prompts=("error",),
    ties=("user_id", "status"),
)
SHOP_AS_OF = "2024-02-01T00:00:00+00:00"


# The week that the stored forecast looks into.
FORECAST_FROM = dt.datetime(2026, 10, 15, tzinfo=dt.timezone.utc)
FORECAST_DAYS = 7
LESSONS = 4

# The stored event log begins here; what happened to older connections at first is unknown.
LOG_BEGINS = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)


def log_session_stats(raw: DataFrame, log: EventLog, as_of: str) -> DataFrame:
    """Session statistics of any event log, by the session keys that it has."""
    winners = threads.final_status(clean_events(raw, log), require_user=True, log=log)
    valid = sessions.valid_sessions(sessions.interval_activity(winners, log), as_of)
    return sessions.session_stats(valid, by=log.session_keys)


def mapped_log_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The login-session job over the ``events`` log of a shop, per user."""
    return log_session_stats(spark.read.parquet(table_path(tables_dir, "events")), SHOP_LOG, SHOP_AS_OF)


def repair_events(events: DataFrame, target_dir: str) -> None:
    """Write the repaired events to ``events`` and the unusable ones, unchanged, to ``set_aside`` with their ``reason``.

    Each distinct row goes to exactly one of the two.  Rows are deduplicated and
    judged once; both outputs are written from that stored copy.
    """
    spark = events.sparkSession
    judged = f"{target_dir}/judged"
    (deduplicated_events(events).select(*EVENT_COLUMNS, repair.defects().alias("reason"))
     .write.mode("overwrite").parquet(judged))
    rows = spark.read.parquet(judged)
    repair.repaired(rows.where(F.col("reason") == "")).write.mode("overwrite").parquet(f"{target_dir}/events")
    original = [F.col(c).alias(AGENT_LOG.columns[c]) for c in EVENT_COLUMNS]
    rows.where(F.col("reason") != "").select(*original, "reason").write.mode("overwrite").parquet(f"{target_dir}/set_aside")


def event_repair(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Repair the event log and return the repaired table as stored."""
    target = target_dir or run_dir(spark, "event_repair")
    repair_events(batch.events(spark, tables_dir), target)
    return spark.read.parquet(f"{target}/events")


def connection_age_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long logins last by the age of the vendor connection, and by that of its credentials."""
    changes = read_connection_changes(spark, table_path(tables_dir, "connection_changes"))
    return session_life.sessions_by_age(batch.valid_sessions(spark, tables_dir), changes)


def restated_daily_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily outcome figures that differ from those published at 06:00 UTC of the next day."""
    return restatements.restated_outcomes(batch.events(spark, tables_dir))


def fetch_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and vendor connection, the stretches of fetches without a success."""
    return failures.outages(batch.user_thread_final_status(spark, tables_dir))


def login_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor name, the chance that a login still works after a given time."""
    return session_life.login_survival(batch.valid_sessions(spark, tables_dir))


def failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor name, the kinds of error message behind attempts that did not succeed."""
    return failures.failure_reasons(batch.events(spark, tables_dir))


def login_prompt_forecast(spark: SparkSession, tables_dir: str, now: dt.datetime = FORECAST_FROM) -> DataFrame:
    """Per user and vendor connection, the risk of a login prompt in the week from ``now``.

    Only events loaded before ``now`` are read.
    """
    known = batch.events(spark, tables_dir).where(F.col("ingested_at") < F.lit(now))
    history = forecast.connection_history(threads.final_status(known, require_user=True), now, FORECAST_DAYS, LESSONS)
    path = run_dir(spark, "login_prompt_forecast")
    history.write.parquet(path)
    return forecast.prompt_risk(spark.read.schema(history.schema).parquet(path))


def warehouse_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the daily rows that the warehouse returned and those computed from the events."""
    warehouse = daily_outcomes(read_result_rows(spark, table_path(tables_dir, "daily_result_rows")))
    return reconcile.daily_differences(warehouse, batch.daily_outcome_rates(spark, tables_dir))


def vendor_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor connection, the runs of days on which unusually many users got no data."""
    return vendors.incidents(batch.user_thread_final_status(spark, tables_dir))


def success_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week and vendor name, its part in the change of the success rate."""
    return vendors.success_drivers(batch.thread_final_status(spark, tables_dir))


def connection_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week of connecting, how many connections deliver data in each later week."""
    changes = read_connection_changes(spark, table_path(tables_dir, "connection_changes"))
    as_of = dt.datetime.fromisoformat(batch.REPORT_AS_OF)
    return retention.connection_retention(batch.user_thread_final_status(spark, tables_dir), changes, LOG_BEGINS, as_of)


def retry_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each kind of unsuccessful fetch and each waiting time, how often the next attempt succeeds."""
    return failures.retry_outcomes(batch.user_thread_final_status(spark, tables_dir))


def agent_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, how many browser agents ran at the same time and for how long."""
    return concurrency.hourly_concurrency(batch.events(spark, tables_dir))
