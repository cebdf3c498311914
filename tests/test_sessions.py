import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from fetchlens.operators import sessions, threads
from fixtures import AS_OF, HAND_ROWS, at, events


def b_threads(spark, rows):
    return threads.final_status(events(spark, rows), require_user=True)


def intervals(spark, rows, **kw):
    act = sessions.interval_activity(b_threads(spark, rows), **kw)
    return {(r.user_id, r.login_time.strftime("%H:%M:%S")): r for r in act.collect()}


def test_hand_fixture_intervals(spark):
    got = intervals(spark, HAND_ROWS)
    summary = {k: (r.next_login_time and r.next_login_time.strftime("%H:%M:%S"), r.fetch_attempts,
                   r.successful_fetches) for k, r in got.items()}
    assert summary == {
        ("u1", "08:00:00"): ("10:09:00", 3, 2),
        ("u1", "10:09:00"): ("12:00:00", 1, 0),
        ("u1", "12:00:00"): (None, 3, 1),
        ("u2", "08:00:59"): ("08:03:01", 1, 1),
        ("u2", "08:03:01"): (None, 1, 1),
    }


def test_hand_fixture_sessions_and_stats(spark):
    act = sessions.interval_activity(b_threads(spark, HAND_ROWS))
    valid = sessions.valid_sessions(act, AS_OF)
    got = {(r.user_id, r.login_time.strftime("%H:%M:%S")): (r.is_active, r.session_hours) for r in valid.collect()}
    assert got == {("u1", "08:00:00"): (False, 2.2), ("u1", "12:00:00"): (True, 12.0),
                   ("u2", "08:00:59"): (False, 0.0)}
    stats = [r.asDict() for r in sessions.session_stats(valid).collect()]
    assert stats == [{"user_id": "u1", "account_id": "cust_1", "provider_name": "vendor_a", "sessions": 2,
                      "active_sessions": 1, "avg_hours": 7.1, "min_hours": 2.2, "max_hours": 12.0,
                      "p50_hours": 2.2, "avg_fetch_attempts": 3.0, "avg_successful_fetches": 1.5}]


def test_tied_prompts_open_one_interval_named_by_the_latest_event(spark):
    rows = [
        (1, "u", "p", "a", "login_requested", at("08:00:00"), "acc_low"),
        (2, "u", "p", "b", "reconnect_requested", at("08:00:00"), "acc_high"),
        (3, "u", "p", "c", "task_completed", at("09:00:00")),
        (4, "u", "p", "d", "task_completed", at("10:00:00")),
        (5, "u", "p", "e", "task_completed", at("07:00:00")),
    ]
    got = intervals(spark, rows)
    assert list(got) == [("u", "08:00:00")]
    r = got[("u", "08:00:00")]
    assert (r.account_id, r.next_login_time, r.fetch_attempts, r.successful_fetches) == ("acc_high", None, 2, 2)


def test_three_minutes_is_kept_two_is_dropped(spark):
    rows = [
        (1, "u", "p", "a", "login_requested", at("08:00:00")),
        (2, "u", "p", "b", "task_completed", at("08:01:00")),
        (3, "u", "p", "c", "login_requested", at("08:03:00")),
        (4, "u", "p", "d", "task_completed", at("08:04:00")),
        (5, "u", "p", "e", "login_requested", at("08:05:59")),
    ]
    valid = sessions.valid_sessions(sessions.interval_activity(b_threads(spark, rows)), AS_OF)
    hours = sorted(r.session_hours for r in valid.collect())
    assert hours == [0.0, 0.1]
    assert [r.sessions for r in sessions.session_stats(valid).collect()] == [1]


def test_a_busy_key_takes_seconds(spark):
    n = 1_000_000
    rows = spark.range(n).select(
        F.lit("u").alias("user_id"), F.lit("p").alias("provider_id"), F.lit("a").alias("account_id"),
        F.lit("V").alias("provider_name"), F.col("id").alias("event_id"), F.lit("t").alias("thread_id"),
        F.timestamp_seconds(F.lit(1_780_000_000) + F.col("id")).alias("created_at"),
        F.when(F.col("id") % 10 == 0, "login_requested").otherwise("task_completed").alias("status"))
    begun = time.monotonic()
    got = sessions.interval_activity(rows).agg(
        F.count("*"), F.sum("fetch_attempts"), F.sum("successful_fetches"), F.count("next_login_time")).first()
    assert tuple(got) == (n // 10, n * 9 // 10, n * 9 // 10, n // 10 - 1)
    assert time.monotonic() - begun < 60


@pytest.mark.parametrize("approx", [False, True])
def test_median_is_a_group_value(spark, approx):
    rows = [(1, "u", "p", "a", "login_requested", at("01:00:00"))]
    rows += [(10 + i, "u", "p", f"s{i}", "task_completed", at(f"0{2 + i}:00:00")) for i in range(2)]
    rows += [(20 + i, "u", "p", f"l{i}", "login_requested", at(f"0{4 + 2 * i}:00:00")) for i in range(3)]
    rows += [(30 + i, "u", "p", f"k{i}", "task_completed", at(f"0{5 + 2 * i}:00:00")) for i in range(3)]
    valid = sessions.valid_sessions(sessions.interval_activity(b_threads(spark, rows)), AS_OF)
    hours = sorted(r.session_hours for r in valid.where("session_hours > 0").collect())
    stat = sessions.session_stats(valid, approx=approx).collect()[0]
    assert stat.p50_hours in hours
    if not approx:
        assert stat.p50_hours == hours[(len(hours) + 1) // 2 - 1]
