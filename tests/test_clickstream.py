"""Session summaries and the interval join on small hand-made click rows."""

import datetime as dt

from eddy.operators import clickstream as cs

UTC = dt.timezone.utc
SCHEMA = "user_id int, device string, click_location string, client_event string, client_timestamp timestamp"


def t(h, m, s):
    return dt.datetime(2021, 11, 16, h, m, s, tzinfo=UTC)


def test_session_example_and_order(spark):
    # arrives out of order; ties on time broken by event with nulls first
    rows = [(48, "tablet", "asia", "food", t(19, 44, 20)), (48, "tablet", "asia", "steps", t(19, 43, 15)),
            (48, "tablet", "asia", None, t(19, 43, 15)), (None, "mobile", "asia", "heart", t(19, 41, 0))]
    out = {(r.user_id, r.device): r for r in cs.click_sessions(spark.createDataFrame(rows, SCHEMA)).collect()}
    s = out[(48, "tablet")]
    assert (s.session, s.event_count, s.begin_navigation, s.end_navigation, s.duration) == \
        ("48 tab", 3, None, "food", 1.08)
    assert s.window_start.astimezone(UTC) == t(19, 40, 0) and s.window_end.astimezone(UTC) == t(19, 50, 0)
    n = out[(None, "mobile")]
    assert (n.session, n.event_count) == (None, 0)


def test_window_edge(spark):
    rows = [(1, "mobile", "asia", "steps", t(19, 49, 59)), (1, "mobile", "asia", "food", t(19, 50, 0)),
            (1, "mobile", "asia", "food", None)]
    out = cs.click_sessions(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.event_count, r.duration) for r in out) == [(1, 0.0), (1, 0.0)]


def test_top_users_ranks(spark):
    rows = [(u, "m", "a", "e", t(1, 0, 0)) for u, n in [(5, 3), (2, 3), (9, 1), (None, 7)] for _ in range(n)]
    out = cs.top_users_by_clicks(spark.createDataFrame(rows, SCHEMA), k=2).collect()
    assert [tuple(r) for r in out] == [(1, 2, 3), (2, 5, 3)]
