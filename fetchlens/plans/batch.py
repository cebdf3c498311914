"""Batch jobs over a folder of Parquet tables.

Every function takes a session and the folder that holds ``agent_events``
(and, where needed, ``segment_rules`` or the warehouse result rows) and
returns a DataFrame.  They are thin compositions of the operators, so each
job is one lazy plan from the Parquet scan to its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchlens.config import table_path
from fetchlens.functions.segments import load_rules, segment_of
from fetchlens.operators import compact, outcomes, sessions, threads
from fetchlens.sources.events import read_events, read_result_rows, read_segment_rules

# Report time of the stored tables: the end of the quarter they cover.
REPORT_AS_OF = "2026-11-01T00:00:00+00:00"

# Rows the dashboard takes from each sorted result.
DASHBOARD_ROW_CAP = 100_000


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_events(spark, table_path(tables_dir, "agent_events"))


def rules(spark: SparkSession, tables_dir: str):
    return load_rules(read_segment_rules(spark, table_path(tables_dir, "segment_rules")))


def thread_final_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.final_status(events(spark, tables_dir))


def user_thread_final_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.final_status(events(spark, tables_dir), require_user=True)


def winner_mismatch_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = events(spark, tables_dir)
    return threads.winner_mismatch(threads.final_status(ev), threads.final_status(ev, require_user=True))


def final_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.status_counts(thread_final_status(spark, tables_dir))


def event_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = events(spark, tables_dir)
    return threads.filter_audit(ev, threads.final_status(ev), threads.final_status(ev, require_user=True))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day: events, late events and final thread outcomes that rest on late events."""
    return threads.late_arrivals(events(spark, tables_dir))


# --- outcome rates --------------------------------------------------------------


def daily_outcome_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes.outcome_rates(thread_final_status(spark, tables_dir))


def exact_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes.exact_counts(thread_final_status(spark, tables_dir))


def top_daily_outcomes(spark: SparkSession, tables_dir: str, k: int = DASHBOARD_ROW_CAP) -> DataFrame:
    return outcomes.rank_outcomes(daily_outcome_rates(spark, tables_dir), k)


def provider_outcome_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes.outcome_rates(thread_final_status(spark, tables_dir), ["provider_name"])


def account_outcome_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes.outcome_rates(thread_final_status(spark, tables_dir), ["account_id"])


def initiator_daily_outcome_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes.outcome_rates(thread_final_status(spark, tables_dir), ["attempt_date", "initiator"])


def provider_daily_outcome_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor name and day: attempts and outcome percentages, to see when a vendor turns hostile."""
    return outcomes.outcome_rates(thread_final_status(spark, tables_dir), ["provider_name", "attempt_date"])


def daily_attempt_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes.daily_totals(thread_final_status(spark, tables_dir))


# --- segments and compact daily records -------------------------------------------


def account_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment of every distinct account id of the event log."""
    accounts = events(spark, tables_dir).select("account_id").distinct()
    return accounts.select("account_id", segment_of("account_id", rules(spark, tables_dir)).alias("seg"))


def daily_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact daily records with counts rebuilt from the rounded rates."""
    return compact.compact_outcomes(daily_outcome_rates(spark, tables_dir), rules(spark, tables_dir))


def exact_daily_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact daily records with exact counts."""
    return compact.compact_exact(exact_daily_counts(spark, tables_dir), rules(spark, tables_dir))


def segment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compact.segment_totals(daily_records(spark, tables_dir))


def segment_daily_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compact.segment_daily_success(daily_records(spark, tables_dir))


def capped_daily_summary(spark: SparkSession, tables_dir: str, k: int = DASHBOARD_ROW_CAP) -> DataFrame:
    """The old run summary: only over the first ``k`` daily rows in success order."""
    top = top_daily_outcomes(spark, tables_dir, k).drop("rank")
    return compact.summary(compact.compact_outcomes(top, rules(spark, tables_dir)))


# --- login sessions ------------------------------------------------------------------


def _activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.interval_activity(threads.final_status(events(spark, tables_dir), require_user=True))


def login_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _activity(spark, tables_dir).select(sessions.INTERVAL_COLUMNS)


def interval_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _activity(spark, tables_dir)


def valid_sessions(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return sessions.valid_sessions(_activity(spark, tables_dir), as_of)


def session_stats(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return sessions.session_stats(valid_sessions(spark, tables_dir, as_of))


def approx_session_stats(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return sessions.session_stats(valid_sessions(spark, tables_dir, as_of), approx=True)


def top_session_stats(
    spark: SparkSession, tables_dir: str, k: int = DASHBOARD_ROW_CAP, as_of: str = REPORT_AS_OF
) -> DataFrame:
    return sessions.rank_sessions(session_stats(spark, tables_dir, as_of), k)


def active_sessions(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return sessions.active_sessions(valid_sessions(spark, tables_dir, as_of))


def provider_session_stats(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return sessions.group_session_stats(valid_sessions(spark, tables_dir, as_of), "provider_name", "provider_name")


def segment_session_stats(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    seg = segment_of("account_id", rules(spark, tables_dir))
    return sessions.group_session_stats(valid_sessions(spark, tables_dir, as_of), seg, "seg")


def session_length_histogram(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Per vendor name: valid sessions of positive length per length band, and how many are still open."""
    return sessions.length_histogram(valid_sessions(spark, tables_dir, as_of))


def session_records(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Compact session records."""
    return compact.compact_sessions(session_stats(spark, tables_dir, as_of), rules(spark, tables_dir))
