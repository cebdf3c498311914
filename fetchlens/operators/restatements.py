"""Published daily figures that later events changed.

Each UTC day is published once, some hours after it ended, from the events
loaded until then.  Late events can still replace a thread's winner, and with
it the thread's outcome, vendor or even day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fetchlens.functions.arith import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date
from fetchlens.operators.threads import known_events
from fetchlens.schema import DAILY_KEYS, DONE

MEASURES = ["published_attempts", "published_successes", "final_attempts", "final_successes"]


def restated_outcomes(events: DataFrame, published_at_hour: int = 6) -> DataFrame:
    """Daily groups whose attempts or successes differ between their publication and now.

    Day D is published at ``published_at_hour`` UTC of the day after it.  A
    thread's winner is followed once, in load order: a running maximum gives
    the winner after each load, which stands until the thread's next load.  It
    counts in the published figures of its own day if that day was published
    while it stood, and in the final ones if it stands last.
    """
    so_far = Window.partitionBy("thread_id").orderBy("ingested_at")
    done = F.coalesce(F.col("status") == DONE, F.lit(False))
    winner = F.struct(done.alias("done"), "created_at", "event_id", "account_id", "provider_name", "initiator")
    standings = (
        known_events(events).where(F.col("thread_id").isNotNull())
        .select("thread_id", "ingested_at", winner.alias("w"))
        .select("ingested_at",
                F.max("w").over(so_far.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("w"),
                F.lead("ingested_at").over(so_far).alias("until"))
        .where(F.col("w.created_at").isNotNull())
        .select("ingested_at", "until", "w.*")
    )
    end_of_day = (F.floor(F.unix_micros("created_at") / MICROS_PER_DAY) + 1) * MICROS_PER_DAY
    published = F.timestamp_micros(end_of_day + published_at_hour * MICROS_PER_HOUR)
    stood = (F.col("ingested_at") < published) & (F.col("until").isNull() | (F.col("until") >= published))
    last = F.col("until").isNull()
    counts = standings.groupBy("account_id", "provider_name", utc_date("created_at").alias("attempt_date"), "initiator").agg(
        F.count_if(stood).alias("published_attempts"),
        F.count_if(stood & F.col("done")).alias("published_successes"),
        F.count_if(last).alias("final_attempts"),
        F.count_if(last & F.col("done")).alias("final_successes"),
    )
    changed = (F.col("published_attempts") != F.col("final_attempts")) | (F.col("published_successes") != F.col("final_successes"))
    return counts.where(changed).select(*DAILY_KEYS, *MEASURES)
