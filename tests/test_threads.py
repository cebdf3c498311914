from fetchlens.operators import threads
from fixtures import HAND_ROWS, at, events


def winners(df):
    return {r.thread_id: (r.event_id, r.status) for r in df.collect()}


def test_completion_beats_later_failure_and_prompt(spark):
    w = winners(threads.final_status(events(spark, HAND_ROWS)))
    assert w["t2"] == (2, "task_completed")
    assert w["t3"] == (5, "task_completed")
    assert "t15" not in w


def test_session_job_drops_rows_without_user_before_choosing(spark):
    ev = events(spark, HAND_ROWS)
    assert winners(threads.final_status(ev))["t16"] == (18, "task_completed")
    assert winners(threads.final_status(ev, require_user=True))["t16"] == (19, "task_started")
    mismatch = threads.winner_mismatch(threads.final_status(ev), threads.final_status(ev, require_user=True))
    assert [tuple(r) for r in mismatch.collect()] == [("t16", 18, 19, "task_completed", "task_started")]


def test_ties_null_times_and_null_threads(spark):
    rows = [
        (1, "u", "p", "a", "task_failed", None),
        (2, "u", "p", "a", "task_failed", at("01:00:00")),
        (3, "u", "p", "b", "task_completed", at("02:00:00")),
        (4, "u", "p", "b", "task_completed", at("02:00:00")),
        (5, "u", "p", None, "task_failed", at("03:00:00")),
        (6, "u", "p", None, "task_completed", at("01:00:00")),
        (7, "u", "p", "c", "TASK_COMPLETED", at("05:00:00")),
        (8, "u", "p", "c", "task_failed", at("04:00:00")),
    ]
    w = winners(threads.final_status(events(spark, rows)))
    assert w == {"a": (2, "task_failed"), "b": (4, "task_completed"), None: (6, "task_completed"),
                 "c": (7, "TASK_COMPLETED")}


def test_repeated_rows_change_nothing(spark):
    ev = events(spark, HAND_ROWS)
    once = sorted(map(tuple, threads.final_status(ev).collect()))
    twice = sorted(map(tuple, threads.final_status(ev.unionByName(ev)).collect()))
    assert once == twice


def test_attempt_date_is_the_winners_utc_day(spark):
    rows = [
        (1, "u", "p", "x", "task_completed", at("23:59:00")),
        (2, "u", "p", "x", "task_failed", at("00:30:00", at("00:00:00").date().replace(day=31))),
    ]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        r = threads.final_status(events(spark, rows)).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.event_id == 1 and str(r.attempt_date) == "2024-01-30"


def test_filter_audit_counts(spark):
    ev = events(spark, HAND_ROWS)
    a, b = threads.final_status(ev), threads.final_status(ev, require_user=True)
    row = threads.filter_audit(ev, a, b).collect()[0].asDict()
    assert row == {"events": 19, "no_provider": 1, "no_user": 1, "a_threads": 15, "b_threads": 15,
                   "mismatched_threads": 1, "null_thread_events": 0}


def test_no_python_in_the_plan(spark):
    plan = threads.final_status(events(spark, HAND_ROWS))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
