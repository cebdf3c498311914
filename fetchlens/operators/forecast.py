"""Forecast which vendor connections will ask for a login soon.

A logistic regression learns from the past: at several earlier moments, what
was known of a connection then, and whether a prompt followed within the
horizon.  It is then asked about the present moment.  Only events given to it
matter, so a forecast for a moment needs the events loaded before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fetchlens.functions.arith import MICROS_PER_DAY
from fetchlens.operators.sessions import PAIR, is_prompt

FEATURES = ["attempts", "recent_attempts", "prompts", "recent_prompts", "idle"]
LOOK_BACK_DAYS = 28
RECENT_DAYS = 7


def connection_history(threads: DataFrame, now: dt.datetime, horizon_days: int, lessons: int) -> DataFrame:
    """Per connection and moment: its features, and whether a prompt ``followed`` within the horizon.

    The moments are ``now``, for which ``followed`` is null, and ``lessons`` earlier
    ones, a horizon apart.  All of them come from one grouping of the threads.
    Counts and idle days are logarithms, as their effect levels off.
    """
    micros = F.unix_micros("created_at")

    def within(start: int, end: int) -> Column:
        return F.coalesce((micros >= start) & (micros < end), F.lit(False))

    def seen(until: int, days: int, also: Column | None = None) -> Column:
        rows = within(until - days * MICROS_PER_DAY, until)
        return F.log1p(F.count_if(rows if also is None else rows & also))

    present = int(now.timestamp()) * 1_000_000
    moments = []
    for lesson in range(lessons + 1):
        at = present - lesson * horizon_days * MICROS_PER_DAY
        idle = (at - F.max(F.when(micros < at, micros))) / MICROS_PER_DAY
        followed = F.max((within(at, at + horizon_days * MICROS_PER_DAY) & is_prompt()).cast("double"))
        moments.append(F.struct(
            F.lit(lesson).alias("lesson"),
            F.count_if(micros < at).alias("known"),
            seen(at, LOOK_BACK_DAYS).alias("attempts"),
            seen(at, RECENT_DAYS).alias("recent_attempts"),
            seen(at, LOOK_BACK_DAYS, is_prompt()).alias("prompts"),
            seen(at, RECENT_DAYS, is_prompt()).alias("recent_prompts"),
            F.log1p(F.least(F.coalesce(idle, F.lit(365.0)), F.lit(365.0))).alias("idle"),
            (followed if lesson else F.lit(None).cast("double")).alias("followed"),
        ))
    return threads.groupBy(*PAIR).agg(F.array(*moments).alias("moments")).select(*PAIR, F.inline("moments"))


def prompt_risk(history: DataFrame) -> DataFrame:
    """``risk`` (0 to 1) that each connection of ``history`` gets a login prompt within the horizon.

    With no past moment to learn from, or only one kind of outcome, every
    connection gets the same smoothed share.
    """
    past = history.where((F.col("lesson") > 0) & (F.col("known") > 0))
    n, prompted = past.agg(F.count("*"), F.coalesce(F.sum("followed"), F.lit(0.0))).first()
    if 0 < prompted < n:
        rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(past)
        model = LogisticRegression(labelCol="followed", regParam=0.001, maxIter=50).fit(rows)
        log_odds = F.lit(float(model.intercept))
        for name, weight in zip(FEATURES, model.coefficients.toArray().tolist()):
            log_odds = log_odds + F.col(name) * weight
        risk = 1 / (1 + F.exp(-log_odds))
    else:
        risk = F.lit((prompted + 1) / (n + 2))
    return history.where(F.col("lesson") == 0).select(*PAIR, risk.alias("risk"))
