"""Report jobs: against their expected-results SQL, and over small tables with known answers."""

import datetime as dt
import os

import pytest

from compare import assert_same, duck
from fetchlens.operators import concurrency, failures, reconcile, repair, restatements, retention, session_life, threads, vendors
from fetchlens.plans import reports, reports_sql as X
from fetchlens.schema import AGENT_LOG, CONNECTION_CHANGES_SCHEMA
from fixtures import AS_OF, HAND_ROWS, at, events

JOBS = [
    (reports.mapped_log_sessions, X.MAPPED_LOG_SESSIONS),
    (reports.event_repair, X.EVENT_REPAIR),
    (reports.connection_age_sessions, X.CONNECTION_AGE_SESSIONS),
    (reports.restated_daily_outcomes, X.RESTATED_DAILY_OUTCOMES),
    (reports.fetch_outages, X.FETCH_OUTAGES),
    (reports.login_survival, X.LOGIN_SURVIVAL),
    (reports.failure_reasons, X.FAILURE_REASONS),
    (reports.warehouse_reconciliation, X.WAREHOUSE_RECONCILIATION),
    (reports.vendor_incidents, X.VENDOR_INCIDENTS),
    (reports.success_change_drivers, X.SUCCESS_CHANGE_DRIVERS),
    (reports.connection_retention, X.CONNECTION_RETENTION),
    (reports.retry_outcomes, X.RETRY_OUTCOMES),
    (reports.agent_concurrency, X.AGENT_CONCURRENCY),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_report_matches_sql(spark, tables, job, sql):
    path, con = tables
    assert assert_same(job(spark, path), con, sql) > 0


def test_both_outputs_of_a_repair_add_up(spark, tables, scratch):
    path, con = tables
    target = f"{scratch}/repair_{os.path.basename(path)}"
    repaired = reports.event_repair(spark, path, target)
    aside = spark.read.parquet(f"{target}/set_aside")
    distinct = con.execute("SELECT count(*) FROM (SELECT DISTINCT * FROM agent_events)").fetchone()[0]
    assert repaired.count() + aside.count() == distinct
    assert aside.count() > 0 and aside.where("reason = ''").count() == 0
    assert aside.columns == [*AGENT_LOG.columns.values(), "reason"]


def test_repair_of_known_misspellings(spark):
    spellings = ["TASK-Completed ", "\ttask_failed\r\n", "Ünbekannt-X", "", None, "task_completed"]
    rows = [(i, "u", "p", f"t{i}", s, at("08:00:00"), "a", name)
            for i, (s, name) in enumerate(zip(spellings, ["Acme", "Acme", "acme ", None, "acme ", "zeta"]))]
    rows.append((9, "u", "q", "t9", "x", at("08:00:00"), "a", None))
    got = {r.event_id: (r.status, r.provider_name) for r in repair.repaired(events(spark, rows)).collect()}
    statuses = ["task_completed", "task_failed", "Ünbekannt_x", "", None, "task_completed"]
    assert got == {i: (s, "Acme") for i, s in enumerate(statuses)} | {9: ("x", None)}


def test_reasons_for_setting_events_aside(spark):
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "u", None, None, "s", None), (2, "u", "p", "t", "s", epoch), (3, "u", "p", "t", "s", at("08:00:00"))]
    got = {r.event_id: r.reason for r in events(spark, rows).select("event_id", repair.defects().alias("reason")).collect()}
    assert got == {1: "no thread_id, no provider_id, no created_at", 2: "created_at of a reset clock", 3: ""}


def test_a_late_completion_restates_two_days(spark):
    first, second = dt.date(2024, 1, 30), dt.date(2024, 1, 31)
    rows = [
        # Failed on the first day, completed on the second; the completion was loaded a week later.
        (1, "u", "p", "t", "task_failed", at("10:00:00", first)),
        (2, "u", "p", "t", "task_completed", at("01:00:00", second), "cust_1", "vendor_a", "user", at("01:00:00", dt.date(2024, 2, 7))),
        # Loaded after midnight, but before the day was published: nothing to restate.
        (3, "u", "p", "s", "task_completed", at("23:00:00", first), "cust_1", "vendor_a", "user", at("05:59:59", second)),
    ]
    got = {r.attempt_date: tuple(r)[4:] for r in restatements.restated_outcomes(events(spark, rows)).collect()}
    assert got == {first: (2, 1, 1, 1), second: (0, 0, 1, 1)}


def test_outages_of_the_hand_fixture(spark):
    winners = threads.final_status(events(spark, HAND_ROWS), require_user=True)
    clock = lambda t: t and t.strftime("%H:%M:%S")
    got = {(r.user_id, clock(r.started_at)): (clock(r.last_success_at), clock(r.recovered_at), r.first_status, r.misses)
           for r in failures.outages(winners).collect()}
    assert got == {
        ("u1", "08:00:00"): (None, "08:10:00", "login_requested", 1),
        ("u1", "09:00:00"): ("08:40:00", "10:09:00", "captcha_requested", 1),
        ("u1", "11:00:00"): ("10:09:00", "13:00:00", "task_failed", 2),
        ("u1", "14:00:00"): ("13:00:00", None, "url_blocked", 2),
        ("u2", "08:00:59"): (None, "08:01:30", "login_requested", 1),
        ("u2", "08:03:01"): ("08:01:30", "09:00:00", "login_requested", 1),
    }


def test_kinds_of_messages(spark):
    messages = {
        "link expired (410) https://a.example/doc/7": "link expired (#) <url>",
        " \t9 of 12 pages\tHTTP://Kept 5\nsecond line": "# of # pages\tHTTP://Kept #",
        "see http://a b http://c\td": "see <url> b <url>\td",
        "\nall on later lines": "",
        None: None,
    }
    df = spark.createDataFrame([(m,) for m in messages], "detail string")
    got = {r.detail: r.kind for r in df.select("detail", failures.message_kind(df.detail).alias("kind")).collect()}
    assert got == messages


def session_rows(spark, lengths):
    rows = [("u", "p", at("08:00:00"), "v", 1, 1, active, hours) for hours, active in lengths]
    return spark.createDataFrame(rows, "user_id string, provider_id string, login_time timestamp, provider_name string, "
                                       "fetch_attempts long, successful_fetches long, is_active boolean, session_hours double")


def test_survival_of_four_sessions(spark):
    got = session_life.login_survival(session_rows(spark, [(1.0, False), (2.0, True), (3.0, False), (4.0, True), (0.0, False)]))
    assert [tuple(r)[1:] for r in got.orderBy("hours").collect()] == [(1.0, 4, 1, 0.75), (3.0, 2, 1, 0.375)]
    assert session_life.login_survival(session_rows(spark, [(1.0, True)])).isEmpty()


def test_ages_count_from_the_latest_change_at_or_before_the_login(spark):
    before = lambda days: at("08:00:00") - dt.timedelta(days=days)
    changes = [(1, "u", "p", "created", before(30)), (2, "u", "p", "created", before(14)), (3, "u", "p", "rotated", before(0)),
               (4, "u", "p", "removed", before(1)), (5, "u", "p", "created", None), (6, "u", "p", "created", before(-1))]
    changes = spark.createDataFrame(changes, CONNECTION_CHANGES_SCHEMA)
    one = session_rows(spark, [(2.5, False)])
    got = {tuple(r) for r in session_life.sessions_by_age(one, changes).collect()}
    assert got == {("connection", 2, 1, 0, 2.5, 2.5), ("credentials", 0, 1, 0, 2.5, 2.5)}
    unknown = {tuple(r)[:3] for r in session_life.sessions_by_age(one, changes.where("false")).collect()}
    assert unknown == {("connection", None, 1), ("credentials", None, 1)}


def test_a_log_without_optional_columns(spark):
    rows = [(1, 7, at("08:00:00"), "error"), (2, 7, at("09:00:00"), "purchase"), (2, 7, at("09:30:00"), "view"),
            (3, 7, at("10:30:00"), "error"), (4, None, at("11:00:00"), "purchase"), (5, 8, at("08:00:00"), "Error")]
    raw = spark.createDataFrame(rows, "event_id long, user_id long, ts timestamp, event_type string")
    got = [tuple(r) for r in reports.log_session_stats(raw, reports.SHOP_LOG, AS_OF).collect()]
    assert got == [(7, 1, 0, 2.5, 2.5, 2.5, 2.5, 1.0, 1.0)]


def test_agent_events_through_the_same_settings(spark, sf001):
    from fetchlens.plans import batch
    raw = spark.read.parquet(f"{sf001}/agent_events.parquet")
    got = reports.log_session_stats(raw, AGENT_LOG, batch.REPORT_AS_OF).collect()
    assert sorted(map(str, got)) == sorted(map(str, batch.session_stats(spark, sf001).collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_best_constant(spark, data_root, scale):
    path = os.path.join(data_root, scale)
    risks = {tuple(r)[:2]: r.risk for r in reports.login_prompt_forecast(spark, path).collect()}
    prompts = duck(path).execute(f"""
        SELECT DISTINCT user_id, provider_id FROM ({X.USER_THREAD_FINAL_STATUS})
        WHERE status IN ('login_requested', 'reconnect_requested')
          AND created_at >= '2026-10-15 00:00:00+00' AND created_at < '2026-10-22 00:00:00+00'""").fetchall()
    share = sum(p in risks for p in prompts) / len(risks)
    error = sum((risk - (pair in set(prompts))) ** 2 for pair, risk in risks.items()) / len(risks)
    assert all(0 <= r <= 1 for r in risks.values()) and len(risks) >= 200
    assert error < 0.9 * share * (1 - share), (error, share * (1 - share))


def test_forecast_without_a_past(spark):
    from fetchlens.operators import forecast
    now = dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc)
    winners = threads.final_status(events(spark, HAND_ROWS), require_user=True)
    risks = forecast.prompt_risk(forecast.connection_history(winners, now, 7, 2)).collect()
    assert sorted(tuple(r) for r in risks) == [("u1", "p1", 0.5), ("u2", "p1", 0.5)]


def test_every_difference_with_the_warehouse_is_listed(spark):
    day = dt.date(2024, 1, 30)
    row = lambda account, attempts, success, captcha=0.0: (account, None, day, "user", attempts, 0.0, success, captcha, 0.0, 0.0)
    schema = ("account_id string, provider_name string, attempt_date date, initiator string, attempts long, "
              "login_requested double, success double, captcha double, fetch_failed double, agent_blocked double")
    computed = spark.createDataFrame([row("same", 2, 50.0), row("unlike", 2, 50.0), row("new", 1, 0.0), row(None, 3, None)], schema)
    warehouse = spark.createDataFrame(
        [(1, *row("same", 2, 50.0)), (2, *row("same", 2, 50.0)), (3, *row("unlike", 3, 50.0, 1.0)), (4, *row("old", 1, 0.0)),
         (5, *row(None, 3, 0.0)), (6, *row("unlike", 2, 50.0))], "row_id long, " + schema)
    got = {(r.account_id, r.row_id): tuple(r)[5:] for r in reconcile.daily_differences(warehouse, computed).collect()}
    assert got == {
        ("unlike", 3): ("both", "attempts,captcha", 3, 2, 50.0, 50.0),
        ("old", 4): ("warehouse", None, 1, None, 0.0, None),
        ("new", None): ("events", None, None, 1, None, 0.0),
        (None, 5): ("both", "success", 3, 3, 0.0, None),
    }


def test_an_incident_needs_more_than_the_usual_failures(spark):
    first = dt.date(2024, 1, 1)
    failed = [0] * 10 + [9, 10, 0, 10]
    rows = [(d * 100 + u, f"u{u}", "p", f"{d}-{u}", "task_failed" if u < n else "task_completed", at("08:00:00", first + dt.timedelta(d)))
            for d, n in enumerate(failed) for u in range(10)]
    # A second attempt that succeeds: the user was served that day.
    rows.append((9999, "u0", "p", "again", "task_completed", at("09:00:00", first + dt.timedelta(10))))
    got = [tuple(r) for r in vendors.incidents(threads.final_status(events(spark, rows))).orderBy("first_day").collect()]
    day = lambda n: first + dt.timedelta(n)
    assert got == [("p", day(10), day(11), 20, 18, 1 / 102), ("p", day(13), day(13), 10, 10, 19 / 132)]


def test_a_tie_with_three_standard_errors_is_no_incident(spark):
    # Without history the usual share is 1/2; all 9 of 9 users failing is then exactly 3 standard errors above it.
    def found(users):
        rows = [(u, f"u{u}", "p", f"t{u}", None, at("08:00:00")) for u in range(users)]
        return vendors.incidents(threads.final_status(events(spark, rows))).count()
    assert (found(9), found(10)) == (0, 1)


def test_drivers_add_up_to_the_change(spark):
    def week(start, monday, attempts):
        return [(start + i, "u", "p", f"t{start + i}", status, at("08:00:00", monday), "a", name)
                for i, (name, status) in enumerate(attempts)]
    good, bad = "task_completed", "task_failed"
    rows = (week(0, dt.date(2024, 1, 1), [("a", good), ("a", bad), (None, good), ("gone", bad)])
            + week(10, dt.date(2024, 1, 14), [("a", good), ("a", good), (None, good), ("new", good)])
            + week(20, dt.date(2024, 1, 22), [("a", bad)]))
    got = vendors.success_drivers(threads.final_status(events(spark, rows))).collect()
    # The third week has no attempts in the week before it.
    assert {r.week_start for r in got} == {dt.date(2024, 1, 8)}
    assert {r.provider_name: tuple(r)[2:] for r in got} == {
        "a": (2, 2, 25.0, 0.0), None: (1, 1, 0.0, 0.0), "gone": (0, 1, 0.0, 18.75), "new": (1, 0, 0.0, 6.25)}
    assert sum(r.rate_effect + r.mix_effect for r in got) == 50.0


def test_retention_counts_connections_by_age(spark):
    monday = dt.date(2024, 1, 1)
    moment = lambda days, hms="12:00:00": at(hms, monday + dt.timedelta(days))
    changes = spark.createDataFrame(
        [(1, "u", "p", "created", moment(1)), (2, "u", "p", "created", moment(9)), (3, "v", "p", "created", moment(6)),
         (4, "old", "p", "created", moment(-9)), (5, "w", "p", "rotated", moment(1))], CONNECTION_CHANGES_SCHEMA)
    rows = [(1, "u", "p", "a", "task_completed", moment(1)), (2, "u", "p", "b", "task_completed", moment(8, "11:59:59")),
            (3, "v", "p", "c", "task_completed", moment(13)), (4, "v", "p", "d", "task_failed", moment(6)),
            (5, "u", "p", "e", "task_completed", moment(0)), (6, "old", "p", "f", "task_completed", moment(2))]
    winners = threads.final_status(events(spark, rows), require_user=True)
    got = retention.connection_retention(winners, changes, moment(0, "00:00:00"), moment(28, "00:00:00"))
    assert sorted(tuple(r) for r in got.collect()) == [(monday, 0, 2, 1), (monday, 1, 2, 1), (monday, 2, 2, 0)]


def test_retries_are_followed_across_days(spark):
    night, morning = at("23:30:00"), at("01:29:59", dt.date(2024, 2, 2))
    rows = [(1, "u", "p", "a", "task_failed", at("08:00:00")), (2, "u", "p", "b", None, at("08:00:00")),
            (3, "u", "p", "c", "task_completed", at("10:00:00"), "x", "y", "retry"), (4, "u", "p", "d", "task_failed", night),
            (5, "u", "p", "e", "task_completed", morning, "x", "y", None), (6, "u", "p", "f", "url_blocked", at("03:00:00", dt.date(2024, 2, 2)))]
    got = {tuple(r) for r in failures.retry_outcomes(threads.final_status(events(spark, rows), require_user=True)).collect()}
    assert got == {("task_failed", "user", 0, 1, 0), (None, "retry", 2, 1, 1), ("task_failed", None, 49, 1, 1), ("url_blocked", None, None, 1, 0)}


def test_agents_that_meet_for_one_moment_overlap(spark):
    span = lambda i, thread, *times: [(i + n, None, None, thread, "s", at(t)) for n, t in enumerate(times)]
    rows = (span(0, "a", "08:10:00", "08:20:00") + span(10, "b", "08:20:00", "10:00:00") + span(20, "c", "08:20:00")
            + span(30, "d", "10:00:01", "10:30:00") + span(40, None, "08:20:00"))
    rows.append((50, "u", "p", "a", "s", dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)))
    got = concurrency.hourly_concurrency(events(spark, rows)).orderBy("hour").collect()
    assert [tuple(r)[1:] for r in got] == [(3, 3, 3000.0), (0, 1, 3600.0), (1, 1, 1799.0)]
    assert got[0].hour.astimezone(dt.timezone.utc) == at("08:00:00")
