"""Expected results of the batch jobs, written as SQL in DuckDB's dialect.

Each constant states what one job returns, written independently of the
Spark plan: the session figures use a plain range join where the Spark job
uses an ordered pass.  The tests run them over the same Parquet tables,
registered as views named ``agent_events``, ``segment_rules``,
``daily_result_rows`` and ``session_result_rows``, and compare results.

Segment SQL uses the ordered rules through a correlated ``MIN(rule_no)``
lookup, so the rule table is data here rather than code.
"""

_A_THREADS = """
SELECT thread_id, event_id, account_id, user_id, provider_id, provider_name,
       task_completion_status AS status, initiator, createdAt AS created_at,
       CAST(timezone('UTC', createdAt) AS DATE) AS attempt_date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY thread_id
    ORDER BY CASE WHEN task_completion_status = 'task_completed' THEN 1 ELSE 0 END DESC,
             createdAt DESC NULLS LAST, event_id DESC) AS rn
  FROM agent_events
  WHERE provider_id IS NOT NULL {extra}
) WHERE rn = 1
"""

THREAD_FINAL_STATUS = _A_THREADS.format(extra="")
USER_THREAD_FINAL_STATUS = _A_THREADS.format(extra="AND user_id IS NOT NULL")

WINNER_MISMATCH_THREADS = f"""
SELECT a.thread_id, a.event_id AS a_event_id, b.event_id AS b_event_id,
       a.status AS a_status, b.status AS b_status
FROM ({THREAD_FINAL_STATUS}) a JOIN ({USER_THREAD_FINAL_STATUS}) b USING (thread_id)
WHERE a.event_id <> b.event_id
"""

FINAL_STATUS_COUNTS = f"""
SELECT status, CAST(count(*) AS BIGINT) AS threads FROM ({THREAD_FINAL_STATUS}) GROUP BY status
"""

EVENT_FILTER_AUDIT = f"""
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM agent_events) AS events,
  (SELECT CAST(count(*) AS BIGINT) FROM agent_events WHERE provider_id IS NULL) AS no_provider,
  (SELECT CAST(count(*) AS BIGINT) FROM agent_events WHERE provider_id IS NOT NULL AND user_id IS NULL) AS no_user,
  (SELECT CAST(count(*) AS BIGINT) FROM ({THREAD_FINAL_STATUS})) AS a_threads,
  (SELECT CAST(count(*) AS BIGINT) FROM ({USER_THREAD_FINAL_STATUS})) AS b_threads,
  (SELECT CAST(count(*) AS BIGINT) FROM ({WINNER_MISMATCH_THREADS})) AS mismatched_threads,
  (SELECT CAST(count(*) AS BIGINT) FROM agent_events WHERE provider_id IS NOT NULL AND thread_id IS NULL)
    AS null_thread_events
"""


LATE_EVENT_REPORT = f"""
WITH e AS (
  SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS load_date,
         epoch_us(ingested_at) - epoch_us(createdAt) AS lag
  FROM agent_events
),
w AS (
  SELECT CAST(timezone('UTC', a.ingested_at) AS DATE) AS load_date,
         coalesce(epoch_us(a.ingested_at) - epoch_us(a.createdAt) > 3600000000, false) AS late
  FROM agent_events a JOIN ({THREAD_FINAL_STATUS}) t ON a.event_id = t.event_id
  QUALIFY row_number() OVER (PARTITION BY t.thread_id, t.event_id) = 1
)
SELECT d.load_date, d.events, d.late_events, d.day_late_events, d.max_lag_hours,
       CAST(coalesce(w.late_winners, 0) AS BIGINT) AS late_winners
FROM (
  SELECT load_date, CAST(count(*) AS BIGINT) AS events,
         CAST(count(*) FILTER (WHERE lag > 3600000000) AS BIGINT) AS late_events,
         CAST(count(*) FILTER (WHERE lag > 86400000000) AS BIGINT) AS day_late_events,
         round(max(lag) / 3600000000.0, 1) AS max_lag_hours
  FROM e GROUP BY load_date
) d LEFT JOIN (
  SELECT load_date, count(*) FILTER (WHERE late) AS late_winners FROM w GROUP BY load_date
) w ON d.load_date IS NOT DISTINCT FROM w.load_date
"""


def _rates(keys: str) -> str:
    def r(cond: str) -> str:
        return f"round(count(*) FILTER (WHERE {cond}) / count(thread_id) * 100, 2)"

    return f"""
SELECT {keys}, CAST(count(thread_id) AS BIGINT) AS attempts,
  {r("status IN ('login_requested', 'reconnect_requested')")} AS login_requested,
  {r("status = 'task_completed'")} AS success,
  {r("status = 'captcha_requested'")} AS captcha,
  {r("status = 'task_failed'")} AS fetch_failed,
  {r("status = 'url_blocked'")} AS agent_blocked
FROM ({THREAD_FINAL_STATUS}) GROUP BY {keys}
"""


DAILY_OUTCOME_RATES = _rates("account_id, provider_name, attempt_date, initiator")
PROVIDER_OUTCOME_RATES = _rates("provider_name")
ACCOUNT_OUTCOME_RATES = _rates("account_id")
INITIATOR_DAILY_OUTCOME_RATES = _rates("attempt_date, initiator")
PROVIDER_DAILY_OUTCOME_RATES = _rates("provider_name, attempt_date")

EXACT_DAILY_COUNTS = f"""
SELECT account_id, provider_name, attempt_date, initiator, CAST(count(thread_id) AS BIGINT) AS attempts,
  CAST(count(*) FILTER (WHERE status IN ('login_requested', 'reconnect_requested')) AS BIGINT) AS login_prompts,
  CAST(count(*) FILTER (WHERE status = 'task_completed') AS BIGINT) AS successes,
  CAST(count(*) FILTER (WHERE status = 'captcha_requested') AS BIGINT) AS captchas,
  CAST(count(*) FILTER (WHERE status = 'task_failed') AS BIGINT) AS failures,
  CAST(count(*) FILTER (WHERE status = 'url_blocked') AS BIGINT) AS blocked
FROM ({THREAD_FINAL_STATUS}) GROUP BY ALL
"""

DAILY_ATTEMPT_TOTALS = f"""
SELECT attempt_date, CAST(count(thread_id) AS BIGINT) AS attempts,
  CAST(count(*) FILTER (WHERE status = 'task_completed') AS BIGINT) AS successes,
  CAST(count(DISTINCT account_id) AS BIGINT) AS accounts,
  round(count(*) FILTER (WHERE status = 'task_completed') / count(thread_id) * 100, 2) AS success
FROM ({THREAD_FINAL_STATUS}) GROUP BY attempt_date
"""

TOP_DAILY_OUTCOMES = f"""
SELECT CAST(row_number() OVER (ORDER BY success DESC NULLS LAST, fetch_failed DESC NULLS LAST,
         attempts DESC, account_id NULLS FIRST, provider_name NULLS FIRST, attempt_date NULLS FIRST,
         initiator NULLS FIRST) AS BIGINT) AS rank, *
FROM ({DAILY_OUTCOME_RATES})
QUALIFY rank <= 100000
"""


def segment_sql(account: str) -> str:
    """The segment of ``account`` under the ordered rules of ``segment_rules``."""
    return f"""(
  SELECT r.segment FROM segment_rules r
  WHERE {account} IS NOT NULL AND r.rule_no = (
    SELECT min(q.rule_no) FROM segment_rules q
    WHERE (q.match_kind = 'account_id' AND {account} = q.pattern)
       OR (q.match_kind = 'token' AND contains(lower({account}), q.pattern))
       OR q.match_kind = 'default'))"""


ACCOUNT_SEGMENTS = f"""
SELECT account_id, {segment_sql("e.account_id")} AS seg
FROM (SELECT DISTINCT account_id FROM agent_events) e
"""

DAILY_OUTCOME_EXPORT = f"""
SELECT account_id AS aid, provider_name AS pn, attempt_date AS dt, initiator AS ini, attempts AS a,
  CAST(round_even(success * attempts / 100, 0) AS BIGINT) AS s,
  CAST(round_even(login_requested * attempts / 100, 0) AS BIGINT) AS l,
  CAST(round_even(captcha * attempts / 100, 0) AS BIGINT) AS ca,
  CAST(round_even(fetch_failed * attempts / 100, 0) AS BIGINT) AS f,
  CAST(round_even(agent_blocked * attempts / 100, 0) AS BIGINT) AS b,
  {segment_sql("d.account_id")} AS seg
FROM ({DAILY_OUTCOME_RATES}) d
"""

EXACT_DAILY_EXPORT = f"""
SELECT account_id AS aid, provider_name AS pn, attempt_date AS dt, initiator AS ini, attempts AS a,
  successes AS s, login_prompts AS l, captchas AS ca, failures AS f, blocked AS b,
  {segment_sql("d.account_id")} AS seg
FROM ({EXACT_DAILY_COUNTS}) d
"""

SEGMENT_TOTALS = f"""
SELECT seg, CAST(sum(a) AS BIGINT) AS attempts FROM ({DAILY_OUTCOME_EXPORT}) GROUP BY seg
"""

SEGMENT_DAILY_SUCCESS = f"""
SELECT seg, dt, CAST(sum(a) AS BIGINT) AS attempts, CAST(coalesce(sum(s), 0) AS BIGINT) AS successes,
  round_even(CAST(coalesce(sum(s), 0) AS DOUBLE) / nullif(sum(a), 0) * 100, 1) AS success_pct
FROM ({DAILY_OUTCOME_EXPORT}) GROUP BY seg, dt
"""

CAPPED_DAILY_SUMMARY = f"""
WITH top AS (
  SELECT CAST(a AS BIGINT) AS a, s FROM ({DAILY_OUTCOME_EXPORT.replace(DAILY_OUTCOME_RATES, TOP_DAILY_OUTCOMES)})
)
SELECT CAST(count(*) AS BIGINT) AS daily_rows, CAST(coalesce(sum(a), 0) AS BIGINT) AS total_attempts,
  CAST(coalesce(sum(s), 0) AS BIGINT) AS successes,
  coalesce(round_even(CAST(coalesce(sum(s), 0) AS DOUBLE) / nullif(sum(a), 0) * 100, 1), 0.0) AS success_pct
FROM top
"""

# --- sessions: written as a range join, independent of the ordered pass -----------

_PROMPTS = "('login_requested', 'reconnect_requested')"

INTERVAL_ACTIVITY = f"""
WITH b AS ({USER_THREAD_FINAL_STATUS}),
pts AS (SELECT * FROM b WHERE created_at IS NOT NULL),
opens AS (
  SELECT user_id, provider_id, created_at AS login_time,
         arg_max(account_id, event_id) AS account_id, arg_max(provider_name, event_id) AS provider_name
  FROM pts WHERE status IN {_PROMPTS}
  GROUP BY user_id, provider_id, created_at
),
intervals AS (
  SELECT user_id, provider_id, login_time,
         lead(login_time) OVER (PARTITION BY user_id, provider_id ORDER BY login_time) AS next_login_time,
         account_id, provider_name
  FROM opens
)
SELECT i.user_id, i.provider_id, i.login_time, i.next_login_time, i.account_id, i.provider_name,
  CAST(count(s.event_id) AS BIGINT) AS fetch_attempts,
  CAST(count(*) FILTER (WHERE s.status = 'task_completed') AS BIGINT) AS successful_fetches
FROM intervals i LEFT JOIN pts s
  ON s.user_id = i.user_id AND s.provider_id = i.provider_id
 AND s.created_at > i.login_time AND (i.next_login_time IS NULL OR s.created_at < i.next_login_time)
GROUP BY ALL
"""

LOGIN_INTERVALS = f"""
SELECT user_id, provider_id, login_time, next_login_time, account_id, provider_name
FROM ({INTERVAL_ACTIVITY})
"""

VALID_SESSIONS = f"""
SELECT *, next_login_time IS NULL AS is_active,
  (date_sub('minute', login_time, coalesce(next_login_time, TIMESTAMPTZ '2026-11-01 00:00:00+00')) * 10 + 30)
    // 60 / 10.0 AS session_hours
FROM ({INTERVAL_ACTIVITY})
WHERE (next_login_time IS NOT NULL AND successful_fetches >= 1)
   OR (next_login_time IS NULL AND successful_fetches >= 1 AND fetch_attempts >= 2)
"""


def _session_measures() -> str:
    return """
  CAST(count(*) AS BIGINT) AS sessions,
  CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active_sessions,
  ((2 * sum(CAST(round(session_hours * 10) AS BIGINT)) + count(*)) // (2 * count(*))) / 10.0 AS avg_hours,
  min(session_hours) AS min_hours,
  max(session_hours) AS max_hours,
  quantile_disc(session_hours, 0.5) AS p50_hours,
  ((20 * sum(fetch_attempts) + count(*)) // (2 * count(*))) / 10.0 AS avg_fetch_attempts,
  ((20 * sum(successful_fetches) + count(*)) // (2 * count(*))) / 10.0 AS avg_successful_fetches"""


SESSION_STATS = f"""
SELECT user_id, account_id, provider_name, {_session_measures()}
FROM ({VALID_SESSIONS}) WHERE session_hours > 0
GROUP BY user_id, account_id, provider_name
"""

TOP_SESSION_STATS = f"""
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, user_id NULLS FIRST, account_id NULLS FIRST,
         provider_name NULLS FIRST) AS BIGINT) AS rank, *
FROM ({SESSION_STATS})
QUALIFY rank <= 100000
"""

ACTIVE_SESSIONS = f"""
SELECT user_id, provider_id, login_time, account_id, provider_name, fetch_attempts, successful_fetches,
  session_hours
FROM ({VALID_SESSIONS}) WHERE is_active
"""

PROVIDER_SESSION_STATS = f"""
SELECT provider_name, CAST(count(*) AS BIGINT) AS sessions,
  CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active_sessions,
  CAST(count(DISTINCT user_id) AS BIGINT) AS users,
  {_session_measures().split("AS active_sessions,", 1)[1]}
FROM ({VALID_SESSIONS}) WHERE session_hours > 0
GROUP BY provider_name
"""

SEGMENT_SESSION_STATS = f"""
SELECT seg, CAST(count(*) AS BIGINT) AS sessions,
  CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active_sessions,
  CAST(count(DISTINCT user_id) AS BIGINT) AS users,
  {_session_measures().split("AS active_sessions,", 1)[1]}
FROM (SELECT *, {segment_sql("v.account_id")} AS seg FROM ({VALID_SESSIONS}) v) WHERE session_hours > 0
GROUP BY seg
"""

SESSION_LENGTH_HISTOGRAM = f"""
SELECT provider_name,
  CASE WHEN session_hours < 1 THEN 'under_1h' WHEN session_hours < 6 THEN '1h_6h'
       WHEN session_hours < 24 THEN '6h_24h' WHEN session_hours < 168 THEN '1d_7d' ELSE 'over_7d' END AS band,
  CAST(count(*) AS BIGINT) AS sessions, CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active_sessions
FROM ({VALID_SESSIONS}) WHERE session_hours > 0
GROUP BY ALL
"""

SESSION_LENGTH_EXPORT = f"""
SELECT user_id AS uid, account_id AS aid, provider_name AS pn, sessions AS n, active_sessions > 0 AS active,
  round_even(avg_hours, 1) AS avg, round_even(p50_hours, 1) AS p50, round_even(min_hours, 1) AS min,
  round_even(max_hours, 1) AS max, round_even(avg_fetch_attempts, 1) AS avg_attempts,
  round_even(avg_successful_fetches, 1) AS avg_successes, {segment_sql("t.account_id")} AS seg
FROM ({SESSION_STATS}) t
"""

DASHBOARD_BUILD = f"""
SELECT CAST((SELECT count(*) FROM ({DAILY_OUTCOME_EXPORT})) AS BIGINT) AS daily_rows,
  CAST((SELECT count(*) FROM ({SESSION_STATS})) AS BIGINT) AS session_rows,
  CAST(coalesce((SELECT sum(a) FROM ({DAILY_OUTCOME_EXPORT})), 0) AS BIGINT) AS total_attempts,
  CAST(coalesce((SELECT sum(s) FROM ({DAILY_OUTCOME_EXPORT})), 0) AS BIGINT) AS successes,
  coalesce((SELECT round_even(CAST(coalesce(sum(s), 0) AS DOUBLE) / nullif(sum(a), 0) * 100, 1)
            FROM ({DAILY_OUTCOME_EXPORT})), 0.0) AS success_pct
"""

# --- warehouse result rows -------------------------------------------------------------

_INT = r"'^\s*[+-]?[0-9]+\s*$'"
_DEC = r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$'"
_SESSION_NUMBERS = ["sessions", "active_sessions", "avg_hours", "min_hours", "max_hours", "p50_hours",
                    "avg_fetch_attempts", "avg_successful_fetches"]


def _field(name: str) -> str:
    return f"json_extract_string(payload, '$.{name}')"


def _rate_field(name: str) -> str:
    return (f"CAST(regexp_replace(trim({_field(name)}), '^np\\.float64\\(\\s*(.*?)\\s*\\)$', '\\1') AS DOUBLE)")


WAREHOUSE_DAILY_OUTCOMES = f"""
SELECT row_id, {_field('account_id')} AS account_id, {_field('provider_name')} AS provider_name,
  CAST({_field('attempt_date')} AS DATE) AS attempt_date, {_field('initiator')} AS initiator,
  CAST({_field('ATTEMPTS')} AS BIGINT) AS attempts, {_rate_field('LOGIN_REQUESTED')} AS login_requested,
  {_rate_field('SUCCESS')} AS success, {_rate_field('CAPTCHA')} AS captcha,
  {_rate_field('FETCH_FAILED')} AS fetch_failed, {_rate_field('AGENT_BLOCKED')} AS agent_blocked
FROM daily_result_rows
"""

PARSED_DAILY_ROWS = f"""
SELECT row_id, {_field('account_id')} AS aid, {_field('provider_name')} AS pn,
  CAST({_field('attempt_date')} AS DATE) AS dt, {_field('initiator')} AS ini,
  CAST({_field('ATTEMPTS')} AS BIGINT) AS a,
  CAST(round_even({_rate_field('SUCCESS')} * CAST({_field('ATTEMPTS')} AS BIGINT) / 100, 0) AS BIGINT) AS s,
  CAST(round_even({_rate_field('LOGIN_REQUESTED')} * CAST({_field('ATTEMPTS')} AS BIGINT) / 100, 0) AS BIGINT) AS l,
  CAST(round_even({_rate_field('CAPTCHA')} * CAST({_field('ATTEMPTS')} AS BIGINT) / 100, 0) AS BIGINT) AS ca,
  CAST(round_even({_rate_field('FETCH_FAILED')} * CAST({_field('ATTEMPTS')} AS BIGINT) / 100, 0) AS BIGINT) AS f,
  CAST(round_even({_rate_field('AGENT_BLOCKED')} * CAST({_field('ATTEMPTS')} AS BIGINT) / 100, 0) AS BIGINT) AS b,
  {segment_sql(_field('account_id'))} AS seg
FROM daily_result_rows
"""

_SESSION_OK = " AND ".join(
    f"coalesce(regexp_matches({_field(n)}, {_INT if n in ('sessions', 'active_sessions') else _DEC}), false)"
    for n in _SESSION_NUMBERS
)

PARSED_SESSION_ROWS = f"""
SELECT row_id, {_field('user_id')} AS uid, {_field('account_id')} AS aid, {_field('provider_name')} AS pn,
  CAST(trim({_field('sessions')}) AS BIGINT) AS n,
  CAST(trim({_field('active_sessions')}) AS BIGINT) > 0 AS active,
  round_even(CAST(trim({_field('avg_hours')}) AS DOUBLE), 1) AS avg,
  round_even(CAST(trim({_field('p50_hours')}) AS DOUBLE), 1) AS p50,
  round_even(CAST(trim({_field('min_hours')}) AS DOUBLE), 1) AS min,
  round_even(CAST(trim({_field('max_hours')}) AS DOUBLE), 1) AS max,
  round_even(CAST(trim({_field('avg_fetch_attempts')}) AS DOUBLE), 1) AS avg_attempts,
  round_even(CAST(trim({_field('avg_successful_fetches')}) AS DOUBLE), 1) AS avg_successes,
  {segment_sql(_field('account_id'))} AS seg
FROM session_result_rows WHERE {_SESSION_OK}
"""

MALFORMED_SESSION_ROWS = f"""
SELECT row_id, payload FROM session_result_rows WHERE NOT ({_SESSION_OK})
"""

DASHBOARD_FROM_RESULT_ROWS = f"""
SELECT CAST((SELECT count(*) FROM ({PARSED_DAILY_ROWS})) AS BIGINT) AS daily_rows,
  CAST((SELECT count(*) FROM ({PARSED_SESSION_ROWS})) AS BIGINT) AS session_rows,
  CAST(coalesce((SELECT sum(a) FROM ({PARSED_DAILY_ROWS})), 0) AS BIGINT) AS total_attempts,
  CAST(coalesce((SELECT sum(s) FROM ({PARSED_DAILY_ROWS})), 0) AS BIGINT) AS successes,
  coalesce((SELECT round_even(CAST(coalesce(sum(s), 0) AS DOUBLE) / nullif(sum(a), 0) * 100, 1)
            FROM ({PARSED_DAILY_ROWS})), 0.0) AS success_pct
"""

EVENT_INGEST = """
SELECT DISTINCT event_id, account_id, user_id, provider_id, provider_name, thread_id,
  task_completion_status AS status, initiator, createdAt AS created_at, ingested_at, detail
FROM agent_events
"""

# Jobs whose result equals a batch job's once all input has been applied.
THREAD_STATUS_MERGE = THREAD_FINAL_STATUS
DAILY_OUTCOME_UPSERT = DAILY_OUTCOME_RATES
INCREMENTAL_SESSION_STATS = SESSION_STATS
STREAMING_THREAD_STATUS = THREAD_FINAL_STATUS
STREAMING_DAILY_OUTCOME_RATES = DAILY_OUTCOME_RATES
STREAMING_SESSION_STATS = SESSION_STATS
