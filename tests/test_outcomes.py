from fetchlens.operators import outcomes, threads
from fixtures import HAND_ROWS, at, events


def test_hand_fixture_rates(spark):
    daily = outcomes.outcome_rates(threads.final_status(events(spark, HAND_ROWS))).collect()
    assert len(daily) == 1
    r = daily[0]
    assert (r.attempts, r.success, r.login_requested, r.captcha, r.fetch_failed, r.agent_blocked) == (
        15, 46.67, 33.33, 6.67, 6.67, 6.67)


def _group(spark, statuses, null_thread_status=None):
    rows = [(i, "u", "p", f"t{i}", s, at("10:00:00")) for i, s in enumerate(statuses, start=1)]
    if null_thread_status:
        rows.append((999, "u", "p", None, null_thread_status, at("10:00:00")))
    return outcomes.outcome_rates(threads.final_status(events(spark, rows))).collect()


def test_rate_divides_then_multiplies_in_doubles(spark):
    r = _group(spark, ["task_completed"] * 23 + ["task_started"] * 137)[0]
    assert r.attempts == 160 and r.success == 14.37


def test_null_thread_counts_in_numerator_only(spark):
    r = _group(spark, ["task_completed"], null_thread_status="task_completed")[0]
    assert r.attempts == 1 and r.success == 200.0


def test_null_thread_alone_has_no_rates(spark):
    rows = [(1, "u", "p", None, "task_completed", at("10:00:00"))]
    r = outcomes.outcome_rates(threads.final_status(events(spark, rows))).collect()[0]
    assert r.attempts == 0 and r.success is None and r.agent_blocked is None


def test_misspelt_statuses_count_only_as_attempts(spark):
    r = _group(spark, ["TASK_COMPLETED", "task-failed", "task_completed ", "task_completed"])[0]
    assert r.attempts == 4 and r.success == 25.0 and r.fetch_failed == 0.0


def test_exact_counts_and_top_k(spark):
    t = threads.final_status(events(spark, [
        (1, "u", "p", "a", "task_completed", at("10:00:00"), "acc1"),
        (2, "u", "p", "b", "task_failed", at("10:00:00"), "acc2"),
        (3, "u", "p", "c", "task_failed", at("10:00:00"), None),
    ]))
    exact = {r.account_id: (r.attempts, r.successes, r.failures) for r in outcomes.exact_counts(t).collect()}
    assert exact == {"acc1": (1, 1, 0), "acc2": (1, 0, 1), None: (1, 0, 1)}
    top = outcomes.rank_outcomes(outcomes.outcome_rates(t), 2).collect()
    assert [(r.rank, r.account_id) for r in top] == [(1, "acc1"), (2, None)]


def test_ranks_over_many_partitions_without_a_window(spark):
    from pyspark.sql import functions as F

    rows = spark.range(5000).select(F.pmod(F.hash("id"), F.lit(40)).alias("score"), "id").repartition(16)
    order = [F.col("score").desc(), F.col("id").asc()]
    expected = sorted(((r.score, r.id) for r in rows.collect()), key=lambda r: (-r[0], r[1]))
    for limit in (0, 1, 1234, 9999):
        found = outcomes.top_k(rows, order, limit)
        assert "Window" not in found._jdf.queryExecution().toString()
        assert sorted(map(tuple, found.collect())) == [(i, *r) for i, r in enumerate(expected[:limit], 1)]
