"""Repair misspelt statuses and vendor names, and set unusable events aside.

A status counts only if its text is exact, so ``TASK-Completed`` would be an
attempt without an outcome.  Vendor names group the reports, so one vendor
under three spellings would be three vendors.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fetchlens.schema import EVENT_COLUMNS


def repaired_status(status: Column) -> Column:
    """A status in its usual spelling: trimmed, ASCII lower case, underscores for hyphens."""
    return F.translate(F.btrim(status, F.lit(" \t\n\r")), string.ascii_uppercase + "-", string.ascii_lowercase + "_")


def defects() -> Column:
    """Why an event is unusable, as a comma-separated text; empty for a usable one."""
    reset_clock = F.unix_micros("created_at") == 0
    checks = {c: F.col(c).isNull() for c in ("thread_id", "provider_id", "created_at")}
    return F.concat_ws(", ", *[F.when(failed, F.lit(f"no {c}")) for c, failed in checks.items()],
                       F.when(reset_clock, F.lit("created_at of a reset clock")))


def usual_names(events: DataFrame) -> DataFrame:
    """One row per ``provider_id``: its most frequent name, ties going to the first in code-point order.

    Rows are counted per spelling before any vendor's rows meet, so a busy
    vendor costs one small row per task.
    """
    spellings = events.where(F.col("provider_name").isNotNull()).groupBy("provider_id", "provider_name").count()
    best = F.min(F.struct((-F.col("count")).alias("n"), "provider_name"))
    return spellings.groupBy("provider_id").agg(best["provider_name"].alias("usual_name"))


def repaired(events: DataFrame) -> DataFrame:
    """Usable events with repaired statuses and one name per ``provider_id``, also where the name was missing."""
    return (
        events.join(usual_names(events), "provider_id", "left")
        .withColumn("status", repaired_status(F.col("status")))
        .withColumn("provider_name", F.col("usual_name"))
        .select(EVENT_COLUMNS)
    )
