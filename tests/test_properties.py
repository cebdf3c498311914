"""Properties on random event sets that are dense in ties, NULLs and repeats.

The brute-force session model below follows the rules directly: prompts
per (user, provider id), one interval per distinct prompt time, and every
thread compared with every interval.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fetchlens.operators import outcomes, sessions, threads
from fetchlens.schema import LOGIN_PROMPTS
from fixtures import AS_OF, events

BASE = dt.datetime(2024, 1, 30, 8, 0, tzinfo=dt.timezone.utc)
STATUSES = ["login_requested", "reconnect_requested", "task_completed", "task_failed", "task_started", None]

event_rows = st.lists(
    st.tuples(
        st.sampled_from(["u1", "u2", None]),
        st.sampled_from(["p1", "p2"]),
        st.sampled_from([f"t{i}" for i in range(12)] + [None]),
        st.sampled_from(STATUSES),
        st.one_of(st.none(), st.integers(min_value=0, max_value=40).map(lambda m: BASE + dt.timedelta(minutes=5 * m))),
    ),
    min_size=1,
    max_size=40,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _rows(raw):
    return [(i + 1, u, p, t, s, ts) for i, (u, p, t, s, ts) in enumerate(raw)]


def brute_force_intervals(b_rows):
    """(user, provider, login, next, attempts, successes) by the rules, from B winners."""
    pts = [r for r in b_rows if r["created_at"] is not None]
    out = []
    for key in {(r["user_id"], r["provider_id"]) for r in pts}:
        mine = [r for r in pts if (r["user_id"], r["provider_id"]) == key]
        prompt_times = sorted({r["created_at"] for r in mine if r["status"] in LOGIN_PROMPTS})
        for i, start in enumerate(prompt_times):
            end = prompt_times[i + 1] if i + 1 < len(prompt_times) else None
            inside = [r for r in mine if r["created_at"] > start and (end is None or r["created_at"] < end)]
            done = sum(1 for r in inside if r["status"] == "task_completed")
            out.append((*key, start, end, len(inside), done))
    return sorted(out, key=str)


@SETTINGS
@given(event_rows)
def test_sessions_match_brute_force(spark, raw):
    ev = events(spark, _rows(raw))
    b = threads.final_status(ev, require_user=True)
    b_rows = [r.asDict() for r in b.collect()]
    expected = brute_force_intervals(b_rows)

    got = sorted(
        ((r.user_id, r.provider_id, r.login_time, r.next_login_time, r.fetch_attempts, r.successful_fetches)
         for r in sessions.interval_activity(b).collect()),
        key=str,
    )
    assert got == expected


@SETTINGS
@given(event_rows)
def test_invariants(spark, raw):
    ev = events(spark, _rows(raw))
    a = threads.final_status(ev)
    a_rows = a.collect()
    assert len({r.thread_id for r in a_rows}) == len(a_rows)
    daily = outcomes.exact_counts(a).collect()
    assert sum(r.attempts for r in daily) == sum(1 for r in a_rows if r.thread_id is not None)
    for r in daily:
        assert r.successes + r.login_prompts + r.failures <= r.attempts + 1

    b = threads.final_status(ev, require_user=True)
    valid = sessions.valid_sessions(sessions.interval_activity(b), AS_OF)
    for r in valid.collect():
        assert 0 <= r.successful_fetches <= r.fetch_attempts
    for r in sessions.session_stats(valid).collect():
        assert r.min_hours <= r.p50_hours <= r.max_hours
        assert r.min_hours <= r.avg_hours <= r.max_hours
        assert r.active_sessions <= r.sessions


@SETTINGS
@given(event_rows, st.integers(min_value=1, max_value=5))
def test_row_order_and_partitioning_change_nothing(spark, raw, parts):
    ev = events(spark, _rows(raw))
    shuffled = ev.repartition(parts).orderBy("event_id", ascending=False)

    def result(df):
        a = threads.final_status(df)
        return sorted(map(tuple, outcomes.outcome_rates(a).collect()), key=str)

    assert result(ev) == result(shuffled)
