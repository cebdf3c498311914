"""How long logins last: by the age of the connection, and as a survival curve."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fetchlens.functions.arith import MICROS_PER_DAY
from fetchlens.operators.sessions import PAIR, positive_sessions, session_measures


def sessions_by_age(sessions: DataFrame, changes: DataFrame) -> DataFrame:
    """Session lengths per age, in whole weeks, of the vendor connection and of its credentials.

    Each session counts under ``connection``, dated from the latest ``created``
    change at or before its login, and under ``credentials``, dated from the
    latest ``created`` or ``rotated`` one.  Without such a change its age is null.

    This is an as-of join: the changes and sessions of a connection are merged
    in time order and the latest change is carried forward.  Both sides are
    shuffled once, and nothing is compared pair by pair.
    """
    logins = positive_sessions(sessions).withColumn("ts", F.unix_micros("login_time"))
    dated = changes.where(F.col("changed_at").isNotNull() & F.col("change").isin("created", "rotated")).select(
        *PAIR, F.unix_micros("changed_at").alias("ts"), "change")
    # A RANGE frame: a change at exactly the login time counts.
    so_far = Window.partitionBy(*PAIR).orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    since = {
        "connection": F.max(F.when(F.col("change") == "created", F.col("ts"))).over(so_far),
        "credentials": F.max(F.when(F.col("change").isNotNull(), F.col("ts"))).over(so_far),
    }
    aged = (
        logins.unionByName(dated, allowMissingColumns=True)
        .withColumns({f"_{name}": start for name, start in since.items()})
        .where(F.col("session_hours").isNotNull())
        .withColumn("_age", F.explode(F.array(*[
            F.struct(F.lit(name).alias("age_of"), F.col(f"_{name}").alias("start")) for name in since])))
    )
    weeks = F.floor((F.col("ts") - F.col("_age.start")) / (7 * MICROS_PER_DAY)).cast("long")
    return (
        aged.groupBy("_age.age_of", weeks.alias("age_weeks")).agg(*session_measures())
        .select("age_of", "age_weeks", "sessions", "active_sessions", "avg_hours", "p50_hours")
    )


def login_survival(sessions: DataFrame) -> DataFrame:
    """Per vendor name, the chance that a login still works after ``hours`` (the Kaplan-Meier estimate).

    One row per length at which a session ended.  Open sessions count as not
    yet ended at their present age, so they don't pull the estimate down as
    they would an average.  Sessions are counted per length first; lengths are
    tenths of an hour, so a vendor has a bounded number of them.
    """
    lengths = positive_sessions(sessions).groupBy("provider_name", "session_hours").agg(
        F.count("*").alias("n"), F.count_if(~F.col("is_active")).alias("ended"))
    by_name = Window.partitionBy("provider_name")
    by_length = by_name.orderBy("session_hours")
    shorter = F.sum("n").over(by_length.rowsBetween(Window.unboundedPreceding, -1))
    at_risk = F.sum("n").over(by_name) - F.coalesce(shorter, F.lit(0))
    up_to_here = by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        lengths.withColumn("at_risk", at_risk)
        .withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(up_to_here))
        .where(F.col("ended") > 0)
        .select("provider_name", F.col("session_hours").alias("hours"), "at_risk", "ended", "survival")
    )
