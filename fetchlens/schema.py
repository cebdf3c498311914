"""Declared schemas and the status vocabulary of the fetch event log."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import types as T

# Raw event table as the agent writes it.
RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("provider_id", T.StringType()),
        T.StructField("provider_name", T.StringType()),
        T.StructField("thread_id", T.StringType()),
        T.StructField("task_completion_status", T.StringType()),
        T.StructField("initiator", T.StringType()),
        T.StructField("createdAt", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("detail", T.StringType()),
    ]
)

# Raw column name -> clean column name.  Everything else keeps its name.
RENAMES = {"task_completion_status": "status", "createdAt": "created_at"}

EVENT_SCHEMA = T.StructType(
    [T.StructField(RENAMES.get(f.name, f.name), f.dataType) for f in RAW_EVENT_SCHEMA.fields]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# One winning event per fetch attempt (thread).
THREAD_COLUMNS = [
    "thread_id",
    "event_id",
    "account_id",
    "user_id",
    "provider_id",
    "provider_name",
    "status",
    "initiator",
    "created_at",
    "attempt_date",
]

SEGMENT_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_no", T.IntegerType()),
        T.StructField("match_kind", T.StringType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("segment", T.StringType()),
    ]
)

RESULT_ROWS_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType()), T.StructField("payload", T.StringType())]
)

# Status values that carry meaning; any other text is still an attempt.
DONE = "task_completed"
LOGIN_PROMPTS = ("login_requested", "reconnect_requested")
CAPTCHA = "captcha_requested"
FAILED = "task_failed"
BLOCKED = "url_blocked"

# Outcome name -> the exact status texts that count for it.
OUTCOMES: dict[str, tuple[str, ...]] = {
    "login_requested": LOGIN_PROMPTS,
    "success": (DONE,),
    "captcha": (CAPTCHA,),
    "fetch_failed": (FAILED,),
    "agent_blocked": (BLOCKED,),
}

# Outcome name -> name of its exact count column.
OUTCOME_COUNT_NAMES = {
    "login_requested": "login_prompts",
    "success": "successes",
    "captcha": "captchas",
    "fetch_failed": "failures",
    "agent_blocked": "blocked",
}

DAILY_KEYS = ["account_id", "provider_name", "attempt_date", "initiator"]
SESSION_KEYS = ["user_id", "account_id", "provider_name"]


@dataclass(frozen=True)
class EventLog:
    """How an event log names its columns, and what its status words mean.

    ``columns`` gives the log's name for each clean column; clean columns
    that it leaves out are absent from the log.  Among a thread's events of
    equal standing and time, the highest of ``ties`` wins, column by column.
    """

    columns: Mapping[str, str]
    success: tuple[str, ...] = (DONE,)
    prompts: tuple[str, ...] = LOGIN_PROMPTS
    ties: tuple[str, ...] = ("event_id",)

    @property
    def session_keys(self) -> list[str]:
        """The keys of session statistics that the log knows."""
        return [c for c in SESSION_KEYS if c in self.columns]


AGENT_LOG = EventLog(columns={RENAMES.get(c, c): c for c in RAW_EVENT_SCHEMA.fieldNames()})

CONNECTION_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("provider_id", T.StringType()),
        T.StructField("change", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)
