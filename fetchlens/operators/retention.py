"""Whether newly connected vendors deliver data, and keep doing so."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fetchlens.functions.arith import MICROS_PER_DAY, utc_date
from fetchlens.operators.sessions import PAIR
from fetchlens.schema import DONE

MICROS_PER_WEEK = 7 * MICROS_PER_DAY


def connection_retention(threads: DataFrame, changes: DataFrame, since: dt.datetime, as_of: dt.datetime) -> DataFrame:
    """Per week of connecting and age in weeks: the connections, and those with a successful fetch at that age.

    A connection starts at its first ``created`` change; those that start before
    ``since`` are left out.  An age is listed once every connection of the
    week has lived through it at ``as_of``, also if none delivered.
    """
    started = (
        changes.where(F.col("change") == "created").groupBy(*PAIR).agg(F.min("changed_at").alias("start"))
        .where(F.col("start") >= F.lit(since))
        .withColumn("week_start", F.date_sub(F.next_day(utc_date("start"), "Mon"), 7))
    )
    delivered = threads.where(F.col("thread_id").isNotNull() & (F.col("status") == DONE)).select(*PAIR, "created_at")
    age = F.floor((F.unix_micros("created_at") - F.unix_micros("start")) / MICROS_PER_WEEK).cast("long")
    delivering = (
        delivered.join(started, PAIR).where(F.col("created_at") >= F.col("start"))
        .select(*PAIR, "week_start", age.alias("age_weeks")).distinct()
        .groupBy("week_start", "age_weeks").agg(F.count("*").alias("delivering"))
    )
    weeks_lived = F.floor((int(as_of.timestamp()) * 1_000_000 - F.unix_date("week_start") * F.lit(MICROS_PER_DAY)) / MICROS_PER_WEEK)
    ages = (
        started.groupBy("week_start").agg(F.count("*").alias("connections"))
        .where(weeks_lived >= 2)
        .select("week_start", F.explode(F.sequence(F.lit(0).cast("long"), weeks_lived - 2)).alias("age_weeks"), "connections")
    )
    return ages.join(delivering, ["week_start", "age_weeks"], "left").select(
        "week_start", "age_weeks", "connections", F.coalesce("delivering", F.lit(0)).alias("delivering"))
