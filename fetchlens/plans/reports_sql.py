"""Expected results of the report jobs, written as SQL in DuckDB's dialect.

As in ``expected_sql``, each constant says what a job returns without
following its plan: range joins stand where the Spark jobs use ordered
passes, and published figures are counted anew for every day.
"""

from fetchlens.plans.expected_sql import (
    DAILY_OUTCOME_RATES,
    SESSION_STATS,
    THREAD_FINAL_STATUS,
    USER_THREAD_FINAL_STATUS,
    VALID_SESSIONS,
    WAREHOUSE_DAILY_OUTCOMES,
)

# The shop's log under the names and status words of the agent's.
_SHOP_ATTEMPTS = """
SELECT event_id AS thread_id, event_id, '' AS account_id, user_id, '' AS provider_id, '' AS provider_name,
  CASE event_type WHEN 'purchase' THEN 'task_completed' WHEN 'error' THEN 'login_requested' ELSE 'other' END AS status,
  timezone('UTC', ts) AS created_at
FROM events WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY coalesce(event_type = 'purchase', false) DESC,
                           ts DESC NULLS LAST, user_id DESC, event_type DESC NULLS LAST) = 1
"""

MAPPED_LOG_SESSIONS = f"""
SELECT * EXCLUDE (account_id, provider_name)
FROM ({SESSION_STATS.replace(USER_THREAD_FINAL_STATUS, _SHOP_ATTEMPTS).replace("2026-11-01", "2024-02-01")})
"""

_USABLE = """
SELECT * FROM (SELECT DISTINCT * FROM agent_events)
WHERE thread_id IS NOT NULL AND provider_id IS NOT NULL AND epoch_us(createdAt) <> 0
"""

EVENT_REPAIR = f"""
WITH kept AS ({_USABLE}),
names AS (
  SELECT provider_id, provider_name FROM kept WHERE provider_name IS NOT NULL
  GROUP BY provider_id, provider_name
  QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY count(*) DESC, provider_name) = 1
)
SELECT event_id, account_id, user_id, k.provider_id, n.provider_name, thread_id,
  regexp_replace(regexp_replace(translate(task_completion_status, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ-',
    'abcdefghijklmnopqrstuvwxyz_'), '^[ \\t\\n\\r]+', ''), '[ \\t\\n\\r]+$', '') AS status,
  initiator, createdAt AS created_at, ingested_at, detail
FROM kept k LEFT JOIN names n ON k.provider_id = n.provider_id
"""

CONNECTION_AGE_SESSIONS = f"""
WITH aged AS (
  SELECT a.age_of, s.*, (
    SELECT (epoch_us(s.login_time) - epoch_us(max(c.changed_at))) // 604800000000
    FROM connection_changes c
    WHERE c.user_id = s.user_id AND c.provider_id = s.provider_id AND c.changed_at <= s.login_time
      AND (c.change = 'created' OR (c.change = 'rotated' AND a.age_of = 'credentials'))) AS age_weeks
  FROM ({VALID_SESSIONS}) s, (VALUES ('connection'), ('credentials')) a(age_of)
  WHERE session_hours > 0
)
SELECT age_of, age_weeks, CAST(count(*) AS BIGINT) AS sessions,
  CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active_sessions,
  ((2 * sum(CAST(round(session_hours * 10) AS BIGINT)) + count(*)) // (2 * count(*))) / 10.0 AS avg_hours,
  quantile_disc(session_hours, 0.5) AS p50_hours
FROM aged GROUP BY age_of, age_weeks
"""

RESTATED_DAILY_OUTCOMES = """
WITH days AS (
  SELECT DISTINCT CAST(timezone('UTC', createdAt) AS DATE) AS day FROM agent_events WHERE createdAt IS NOT NULL
),
e AS (
  SELECT *, coalesce(task_completion_status = 'task_completed', false) AS done
  FROM agent_events WHERE provider_id IS NOT NULL AND thread_id IS NOT NULL
),
published AS (
  SELECT * FROM days JOIN e ON epoch_us(e.ingested_at) < epoch_us(CAST(day AS TIMESTAMP)) + 30 * 3600000000
  QUALIFY row_number() OVER (PARTITION BY day, thread_id ORDER BY done DESC, createdAt DESC NULLS LAST, event_id DESC) = 1
),
final AS (
  SELECT * FROM e
  QUALIFY row_number() OVER (PARTITION BY thread_id ORDER BY done DESC, createdAt DESC NULLS LAST, event_id DESC) = 1
),
counted AS (
  SELECT account_id, provider_name, day AS attempt_date, initiator, 1 AS p, CAST(done AS INT) AS ps, 0 AS f, 0 AS fs
  FROM published WHERE CAST(timezone('UTC', createdAt) AS DATE) = day
  UNION ALL
  SELECT account_id, provider_name, CAST(timezone('UTC', createdAt) AS DATE), initiator, 0, 0, 1, CAST(done AS INT)
  FROM final WHERE createdAt IS NOT NULL
)
SELECT account_id, provider_name, attempt_date, initiator, CAST(sum(p) AS BIGINT) AS published_attempts,
  CAST(sum(ps) AS BIGINT) AS published_successes, CAST(sum(f) AS BIGINT) AS final_attempts,
  CAST(sum(fs) AS BIGINT) AS final_successes
FROM counted GROUP BY ALL HAVING sum(p) <> sum(f) OR sum(ps) <> sum(fs)
"""

FETCH_OUTAGES = f"""
WITH t AS (
  SELECT *, coalesce(status = 'task_completed', false) AS done FROM ({USER_THREAD_FINAL_STATUS}) WHERE created_at IS NOT NULL
),
misses AS (
  SELECT m.user_id, m.provider_id, m.created_at, m.event_id, m.status,
    max(s.created_at) FILTER (WHERE s.created_at < m.created_at) AS last_success_at,
    min(s.created_at) FILTER (WHERE s.created_at > m.created_at) AS recovered_at
  FROM t m LEFT JOIN t s ON s.done AND s.user_id = m.user_id AND s.provider_id = m.provider_id
  WHERE NOT m.done
  GROUP BY ALL HAVING NOT coalesce(bool_or(s.created_at = m.created_at), false)
)
SELECT user_id, provider_id, min(created_at) AS started_at, last_success_at, recovered_at,
  first(status ORDER BY created_at, event_id DESC) AS first_status, CAST(count(*) AS BIGINT) AS misses
FROM misses GROUP BY user_id, provider_id, last_success_at, recovered_at
"""

LOGIN_SURVIVAL = f"""
WITH s AS (SELECT * FROM ({VALID_SESSIONS}) WHERE session_hours > 0),
steps AS (
  SELECT e.provider_name, e.hours, e.ended, (
    SELECT count(*) FROM s WHERE s.provider_name IS NOT DISTINCT FROM e.provider_name AND s.session_hours >= e.hours) AS at_risk
  FROM (SELECT provider_name, session_hours AS hours, count(*) AS ended FROM s WHERE NOT is_active GROUP BY ALL) e
)
SELECT provider_name, hours, CAST(at_risk AS BIGINT) AS at_risk, CAST(ended AS BIGINT) AS ended,
  product(1 - ended / at_risk) OVER (PARTITION BY provider_name ORDER BY hours) AS survival
FROM steps
"""

FAILURE_REASONS = f"""
SELECT t.provider_name, t.status,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_extract(e.detail, '^[^\\n\\r]*'),
    'https?://[^ \\t]*', '<url>', 'g'), '[0-9]+', '#', 'g'), '^[ \\t]+', ''), '[ \\t]+$', '') AS reason,
  CAST(count(*) AS BIGINT) AS attempts, min(t.created_at) AS first_seen, max(t.created_at) AS last_seen
FROM ({THREAD_FINAL_STATUS}) t
JOIN (SELECT event_id, any_value(detail) AS detail FROM agent_events GROUP BY event_id) e USING (event_id)
WHERE t.status IS DISTINCT FROM 'task_completed'
GROUP BY ALL
"""

_FIGURES = ["attempts", "login_requested", "success", "captcha", "fetch_failed", "agent_blocked"]

WAREHOUSE_RECONCILIATION = f"""
WITH w AS ({WAREHOUSE_DAILY_OUTCOMES}), e AS (SELECT *, true AS there FROM ({DAILY_OUTCOME_RATES})),
pairs AS (
  SELECT w.*, e.attempts AS events_attempts, e.success AS events_success,
    concat_ws(',', {", ".join(f"CASE WHEN w.{f} IS DISTINCT FROM e.{f} THEN '{f}' END" for f in _FIGURES)}) AS unlike, e.there
  FROM w LEFT JOIN e ON w.account_id IS NOT DISTINCT FROM e.account_id AND w.provider_name IS NOT DISTINCT FROM e.provider_name
    AND w.attempt_date IS NOT DISTINCT FROM e.attempt_date AND w.initiator IS NOT DISTINCT FROM e.initiator
)
SELECT account_id, provider_name, attempt_date, initiator, row_id, CASE WHEN there THEN 'both' ELSE 'warehouse' END AS side,
  CASE WHEN there THEN unlike END AS differs, attempts AS warehouse_attempts, events_attempts,
  success AS warehouse_success, events_success
FROM pairs WHERE there IS NULL OR unlike <> ''
UNION ALL
SELECT account_id, provider_name, attempt_date, initiator, NULL, 'events', NULL, NULL, attempts, NULL, success
FROM e WHERE NOT EXISTS (
  SELECT 1 FROM w WHERE w.account_id IS NOT DISTINCT FROM e.account_id AND w.provider_name IS NOT DISTINCT FROM e.provider_name
    AND w.attempt_date IS NOT DISTINCT FROM e.attempt_date AND w.initiator IS NOT DISTINCT FROM e.initiator)
"""

VENDOR_INCIDENTS = f"""
WITH users AS (
  SELECT provider_id, attempt_date AS day, user_id, count(*) FILTER (WHERE status = 'task_completed') = 0 AS failed
  FROM ({USER_THREAD_FINAL_STATUS}) WHERE thread_id IS NOT NULL AND attempt_date IS NOT NULL GROUP BY ALL
),
days AS (SELECT provider_id, day, count(*) AS n, count(*) FILTER (WHERE failed) AS f FROM users GROUP BY ALL),
judged AS (
  SELECT d.*, (coalesce(sum(h.f), 0) + 1) / (coalesce(sum(h.n), 0) + 2) AS usual
  FROM days d LEFT JOIN days h ON h.provider_id = d.provider_id AND h.day BETWEEN d.day - 28 AND d.day - 1
  GROUP BY ALL
),
bad AS (SELECT * FROM judged WHERE f / n - usual > 3 * sqrt(usual * (1 - usual) / n) + 1e-12),
firsts AS (SELECT * FROM bad b WHERE NOT EXISTS (SELECT 1 FROM bad p WHERE p.provider_id = b.provider_id AND p.day = b.day - 1))
SELECT provider_id, first_day, max(day) AS last_day, CAST(sum(n) AS BIGINT) AS tried, CAST(sum(f) AS BIGINT) AS failed, usual_share
FROM (
  SELECT b.provider_id, b.day, b.n, b.f, max(s.day) AS first_day, arg_max(s.usual, s.day) AS usual_share
  FROM bad b JOIN firsts s ON s.provider_id = b.provider_id AND s.day <= b.day GROUP BY ALL
)
GROUP BY provider_id, first_day, usual_share
"""

SUCCESS_CHANGE_DRIVERS = f"""
WITH t AS (
  SELECT CAST(date_trunc('week', attempt_date) AS DATE) AS week, provider_name, coalesce(status = 'task_completed', false) AS done
  FROM ({THREAD_FINAL_STATUS}) WHERE thread_id IS NOT NULL AND attempt_date IS NOT NULL
),
totals AS (SELECT week, count(*) AS n, avg(CAST(done AS INT)) AS rate FROM t GROUP BY week),
names AS (SELECT week, provider_name, count(*) AS n, avg(CAST(done AS INT)) AS rate FROM t GROUP BY ALL),
listed AS (
  SELECT DISTINCT a.week, n.provider_name, a.n AS all1, b.n AS all0, a.rate AS total1, b.rate AS total0
  FROM totals a JOIN totals b ON b.week = a.week - 7 JOIN names n ON n.week IN (a.week, b.week)
),
sides AS (
  SELECT l.*, coalesce(x.n, 0) AS n1, coalesce(y.n, 0) AS n0, coalesce(x.rate, y.rate) AS rate1, coalesce(y.rate, x.rate) AS rate0
  FROM listed l
  LEFT JOIN names x ON x.week = l.week AND x.provider_name IS NOT DISTINCT FROM l.provider_name
  LEFT JOIN names y ON y.week = l.week - 7 AND y.provider_name IS NOT DISTINCT FROM l.provider_name
)
SELECT week AS week_start, provider_name, CAST(n1 AS BIGINT) AS attempts, CAST(n0 AS BIGINT) AS previous_attempts,
  round(50 * (rate1 - rate0) * (n0 / all0 + n1 / all1), 9) AS rate_effect,
  round(50 * (n1 / all1 - n0 / all0) * (rate0 + rate1 - total0 - total1), 9) AS mix_effect
FROM sides
"""

CONNECTION_RETENTION = f"""
WITH c AS (
  SELECT user_id, provider_id, min(changed_at) AS start,
    CAST(date_trunc('week', timezone('UTC', min(changed_at))) AS DATE) AS week_start
  FROM connection_changes WHERE change = 'created'
  GROUP BY ALL HAVING min(changed_at) >= TIMESTAMPTZ '2026-08-01 00:00:00+00'
),
ages AS (
  SELECT week_start, age_weeks, count(*) AS connections FROM c, range(0, 60) r(age_weeks)
  WHERE week_start + CAST(7 * (age_weeks + 2) AS INT) <= DATE '2026-11-01' GROUP BY ALL
),
d AS (
  SELECT DISTINCT c.*, (epoch_us(t.created_at) - epoch_us(c.start)) // 604800000000 AS age_weeks
  FROM c JOIN ({USER_THREAD_FINAL_STATUS}) t USING (user_id, provider_id)
  WHERE t.thread_id IS NOT NULL AND t.status = 'task_completed' AND t.created_at >= c.start
)
SELECT week_start, age_weeks, CAST(connections AS BIGINT) AS connections,
  CAST((SELECT count(*) FROM d WHERE d.week_start = ages.week_start AND d.age_weeks = ages.age_weeks) AS BIGINT) AS delivering
FROM ages
"""

RETRY_OUTCOMES = f"""
WITH t AS (
  SELECT status, coalesce(status = 'task_completed', false) AS done, created_at, lead(initiator) OVER w AS next_initiator,
    lead(coalesce(status = 'task_completed', false)) OVER w AS recovers, lead(created_at) OVER w AS next_at
  FROM ({USER_THREAD_FINAL_STATUS}) WHERE thread_id IS NOT NULL AND created_at IS NOT NULL
  WINDOW w AS (PARTITION BY user_id, provider_id ORDER BY created_at, event_id)
)
SELECT status, next_initiator, (epoch_us(next_at) - epoch_us(created_at)) // 3600000000 AS wait_hours,
  CAST(count(*) AS BIGINT) AS misses, CAST(count(*) FILTER (WHERE recovers) AS BIGINT) AS recovered
FROM t WHERE NOT done GROUP BY ALL
"""

AGENT_CONCURRENCY = """
WITH a AS (
  SELECT min(epoch_us(createdAt)) AS s, max(epoch_us(createdAt)) AS e FROM agent_events
  WHERE thread_id IS NOT NULL AND epoch_us(createdAt) <> 0 GROUP BY thread_id
),
p AS (SELECT s, e, unnest(range(s // 3600000000, e // 3600000000 + 1)) AS h FROM a),
inside AS (SELECT h, greatest(s, h * 3600000000) AS f, least(e, (h + 1) * 3600000000) AS t, s >= h * 3600000000 AS began FROM p),
moments AS (
  SELECT x.h, x.f, count(*) AS running FROM (SELECT DISTINCT h, f FROM inside) x
  JOIN inside y ON y.h = x.h AND y.f <= x.f AND y.t >= x.f GROUP BY ALL
)
SELECT to_timestamp(h * 3600) AS hour, CAST(count(*) FILTER (WHERE began) AS BIGINT) AS started,
  (SELECT max(running) FROM moments m WHERE m.h = inside.h) AS peak, CAST(sum(t - f) AS BIGINT) / 1000000 AS busy_seconds
FROM inside GROUP BY h
"""
