"""Small event tables built by the tests, with known answers.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from fetchlens.schema import EVENT_SCHEMA

UTC = dt.timezone.utc
DAY = dt.date(2024, 1, 30)
AS_OF = "2024-01-31T00:00:00+00:00"


def at(hms: str, day: dt.date = DAY) -> dt.datetime:
    h, m, s = (int(x) for x in hms.split(":"))
    return dt.datetime(day.year, day.month, day.day, h, m, s, tzinfo=UTC)


def events(spark, rows):
    """Clean events from tuples (event_id, user, provider, thread, status, time[, account, name, initiator, ingested])."""
    full = []
    for r in rows:
        event_id, user, provider, thread, status, time = r[:6]
        account = r[6] if len(r) > 6 else "cust_1"
        name = r[7] if len(r) > 7 else "vendor_a"
        initiator = r[8] if len(r) > 8 else "user"
        ingested = r[9] if len(r) > 9 else (time or at("23:59:59"))
        full.append((event_id, account, user, provider, name, thread, status, initiator, time, ingested, None))
    return spark.createDataFrame(full, EVENT_SCHEMA)


# One account, vendor, day and initiator; two users with one vendor connection.
HAND_ROWS = [
    (1, "u1", "p1", "t1", "login_requested", at("08:00:00")),
    (2, "u1", "p1", "t2", "task_completed", at("08:10:00")),
    (3, "u1", "p1", "t2", "task_failed", at("08:20:00")),
    (4, "u1", "p1", "t3", "login_requested", at("08:30:00")),
    (5, "u1", "p1", "t3", "task_completed", at("08:40:00")),
    (6, "u1", "p1", "t4", "captcha_requested", at("09:00:00")),
    (7, "u1", "p1", "t5", "reconnect_requested", at("10:09:00")),
    (8, "u1", "p1", "t6", "task_completed", at("10:09:00")),
    (9, "u1", "p1", "t7", "task_failed", at("11:00:00")),
    (10, "u1", "p1", "t8", "login_requested", at("12:00:00")),
    (11, "u1", "p1", "t9", "task_completed", at("13:00:00")),
    (12, "u1", "p1", "t10", "url_blocked", at("14:00:00")),
    (13, "u2", "p1", "t11", "login_requested", at("08:00:59")),
    (14, "u2", "p1", "t12", "task_completed", at("08:01:30")),
    (15, "u2", "p1", "t13", "login_requested", at("08:03:01")),
    (16, "u2", "p1", "t14", "task_completed", at("09:00:00")),
    (17, "u2", None, "t15", "task_completed", at("10:00:00")),
    (18, None, "p1", "t16", "task_completed", at("11:00:00")),
    (19, "u1", "p1", "t16", "task_started", at("15:00:00")),
]
