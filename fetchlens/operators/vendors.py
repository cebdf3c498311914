"""What happens at the vendors: days on which they fail many users, and why the success rate moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fetchlens.schema import DONE

HISTORY_DAYS = 28


def _counted(threads: DataFrame) -> DataFrame:
    """The attempts with a known thread and day, and whether each is ``done``."""
    known = threads.where(F.col("thread_id").isNotNull() & F.col("attempt_date").isNotNull())
    return known.withColumn("done", F.coalesce(F.col("status") == DONE, F.lit(False)))


def incidents(threads: DataFrame) -> DataFrame:
    """Runs of days on which unusually many users of a vendor connection got no data.

    A user counts once a day, as failed if none of the day's attempts succeeded.
    ``usual_share`` is the smoothed share of failed users over the 28 days before.
    A day is bad when its own share exceeds that by more than three standard
    errors.  Both sides are squared and multiplied out, so whole numbers are
    compared and a tie is never decided by rounding.
    """
    users = _counted(threads).groupBy("provider_id", "attempt_date", "user_id").agg(F.max("done").alias("served"))
    days = users.groupBy("provider_id", "attempt_date").agg(
        F.count("*").alias("tried"), F.count_if(~F.col("served")).alias("failed"))
    by_day = Window.partitionBy("provider_id").orderBy("day")
    before = by_day.rangeBetween(-HISTORY_DAYS, -1)
    days = (
        days.withColumn("day", F.unix_date("attempt_date"))
        .withColumn("p", F.coalesce(F.sum("failed").over(before), F.lit(0)) + 1)
        .withColumn("q", F.coalesce(F.sum("tried").over(before), F.lit(0)) + 2)
    )
    n, f, p, q = (F.col(c).cast("decimal(12,0)") for c in ("tried", "failed", "p", "q"))
    excess = f * q - n * p
    bad = days.where((excess > 0) & (excess * excess > n * p * (q - p) * 9))
    # Consecutive days keep the same distance to their row number.
    return (
        bad.withColumn("run", F.col("day") - F.row_number().over(by_day))
        .groupBy("provider_id", "run")
        .agg(F.min("attempt_date").alias("first_day"), F.max("attempt_date").alias("last_day"),
             F.sum("tried").alias("tried"), F.sum("failed").alias("failed"),
             F.min_by(F.col("p") / F.col("q"), "day").alias("usual_share"))
        .drop("run")
    )


def success_drivers(threads: DataFrame) -> DataFrame:
    """Per week and vendor name, its part in the change of the success rate since the week before.

    ``rate_effect`` is due to the vendor's own success rate, ``mix_effect`` to its
    share of all attempts, both in percentage points.  Over a week's vendors they
    add up to the change of the overall rate.  A vendor without attempts in one
    of the two weeks has share 0 there and the other week's rate.

    Each weekly count stands in its own week and, as the previous one, in the
    next, so that weeks are compared without a join.
    """
    week = F.date_sub(F.next_day("attempt_date", "Mon"), 7)
    weekly = _counted(threads).groupBy(week.alias("week"), "provider_name").agg(
        F.count("*").alias("n"), F.count_if("done").alias("ok"))
    zero = F.lit(0).cast("long")
    both = F.inline(F.array(
        F.struct(F.col("week").alias("week_start"), F.col("n").alias("n1"), F.col("ok").alias("ok1"), zero.alias("n0"), zero.alias("ok0")),
        F.struct(F.date_add("week", 7).alias("week_start"), zero.alias("n1"), zero.alias("ok1"), F.col("n").alias("n0"), F.col("ok").alias("ok0")),
    ))
    counts = ["n1", "ok1", "n0", "ok0"]
    compared = (
        weekly.select("provider_name", both).groupBy("week_start", "provider_name").agg(*[F.sum(c).alias(c) for c in counts])
        .withColumns({f"all_{c}": F.sum(c).over(Window.partitionBy("week_start")) for c in counts})
        .where((F.col("all_n1") > 0) & (F.col("all_n0") > 0))
    )
    share1, share0 = F.col("n1") / F.col("all_n1"), F.col("n0") / F.col("all_n0")
    own1, own0 = F.try_divide("ok1", "n1"), F.try_divide("ok0", "n0")
    rate1, rate0 = F.coalesce(own1, own0), F.coalesce(own0, own1)
    total1, total0 = F.col("all_ok1") / F.col("all_n1"), F.col("all_ok0") / F.col("all_n0")
    return compared.select(
        "week_start", "provider_name", F.col("n1").alias("attempts"), F.col("n0").alias("previous_attempts"),
        F.round((rate1 - rate0) * (share0 + share1) * 50, 9).alias("rate_effect"),
        F.round((share1 - share0) * (rate0 + rate1 - total0 - total1) * 50, 9).alias("mix_effect"),
    )
