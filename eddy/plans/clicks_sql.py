"""DuckDB SQL stating what the click and movement jobs return.

Each constant is one query over the stored tables (views named after them); the
test suite runs it next to the Spark job and compares the rows.  Decoding rules
are those of ``eddy.sources.messages``.
"""

_INT_TYPES = "('UBIGINT', 'BIGINT')"


def _decode_cte(table: str, fields: list[tuple[str, str]], keep: str) -> str:
    def field(name, kind):
        t = f"json_type(j, '$.{name}')"
        if kind == "int":
            return (f"CASE WHEN {t} IN {_INT_TYPES} THEN TRY_CAST(json_extract(j, '$.{name}') AS INTEGER) END AS {name}")
        if kind == "string":
            return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(j, '$.{name}') END AS {name}"
        return (f"CASE WHEN {t} IN {_INT_TYPES} THEN make_timestamp(TRY_CAST(json_extract(j, '$.{name}') AS BIGINT) * 1000000) "
                f"WHEN {t} = 'VARCHAR' THEN try_strptime(json_extract_string(j, '$.{name}'), '%Y-%m-%d %H:%M:%S.%g') END AS {name}")
    cols = ",\n       ".join(field(n, k) for n, k in fields)
    return f"""raw AS (SELECT {keep}, TRY(decode(msg_value)) AS txt FROM {table}),
obj AS (SELECT {keep}, CASE WHEN json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt::JSON END END AS j FROM raw),
decoded AS (SELECT {keep},
       {cols}
FROM obj)"""


CLICK_FIELDS = [("user_id", "int"), ("device", "string"), ("click_location", "string"),
                ("client_event", "string"), ("client_timestamp", "time")]
MOVEMENT_FIELDS = [("user_id", "int"), ("location", "string"), ("segment", "string"),
                   ("user_timestamp", "time")]

CLICKS_CTE = _decode_cte("click_messages", CLICK_FIELDS, "topic_partition, msg_offset, msg_key, msg_value, msg_ts")
MOVEMENTS_CTE = _decode_cte("movement_messages", MOVEMENT_FIELDS, "topic_partition, msg_offset, msg_ts")

_WINDOW = ("make_timestamp(CAST(floor(epoch_us({ts}) / 600000000) AS BIGINT) * 600000000) AS window_start, "
           "make_timestamp(CAST(floor(epoch_us({ts}) / 600000000) AS BIGINT) * 600000000 + 600000000) AS window_end")

DECODE_CLICK_MESSAGES_SQL = f"""WITH {CLICKS_CTE}
SELECT topic_partition, msg_offset, user_id, device, click_location, client_event, client_timestamp
FROM decoded"""

DECODE_MOVEMENT_MESSAGES_SQL = f"""WITH {MOVEMENTS_CTE}
SELECT topic_partition, msg_offset, user_id, location, segment, user_timestamp FROM decoded"""

CLICK_MESSAGE_REJECTS_SQL = f"""WITH {CLICKS_CTE}
SELECT topic_partition, msg_offset, msg_value,
       CASE WHEN user_id IS NULL AND device IS NULL AND click_location IS NULL
                 AND client_event IS NULL AND client_timestamp IS NULL THEN 'unparseable'
            ELSE 'incomplete' END AS reason
FROM decoded
WHERE user_id IS NULL OR device IS NULL OR click_location IS NULL
   OR client_event IS NULL OR client_timestamp IS NULL"""

CLICK_SESSIONS_SQL = f"""WITH {CLICKS_CTE},
w AS (SELECT *, {_WINDOW.format(ts="client_timestamp")} FROM decoded WHERE client_timestamp IS NOT NULL),
ranked AS (SELECT *,
  row_number() OVER (PARTITION BY user_id, device, window_start
                     ORDER BY client_timestamp, client_event NULLS FIRST) AS rn_first,
  row_number() OVER (PARTITION BY user_id, device, window_start
                     ORDER BY client_timestamp DESC, client_event DESC NULLS LAST) AS rn_last
  FROM w)
SELECT user_id, device,
       CAST(user_id AS VARCHAR) || ' ' || substring(device, 1, 3) AS session,
       window_start, max(window_end) AS window_end,
       count(user_id) AS event_count,
       max(CASE WHEN rn_first = 1 THEN client_event END) AS begin_navigation,
       max(CASE WHEN rn_last = 1 THEN client_event END) AS end_navigation,
       min(client_timestamp) AS begin_session, max(client_timestamp) AS end_session,
       CAST(round(CAST(epoch_us(max(client_timestamp)) - epoch_us(min(client_timestamp)) AS DECIMAL(20,0))
                  / 60000000, 2) AS DOUBLE) AS duration
FROM ranked GROUP BY user_id, device, window_start"""

CLICKS_PER_WINDOW_SQL = f"""WITH {CLICKS_CTE},
w AS (SELECT *, {_WINDOW.format(ts="client_timestamp")} FROM decoded WHERE client_timestamp IS NOT NULL)
SELECT window_start, window_end, click_location, client_event, count(*) AS clicks
FROM w GROUP BY ALL"""

ACTIVE_USERS_PER_WINDOW_SQL = f"""WITH {CLICKS_CTE},
w AS (SELECT *, {_WINDOW.format(ts="client_timestamp")} FROM decoded WHERE client_timestamp IS NOT NULL)
SELECT window_start, window_end, count(DISTINCT user_id) AS active_users FROM w GROUP BY ALL"""

TOP_USERS_BY_CLICKS_SQL = f"""WITH {CLICKS_CTE},
c AS (SELECT user_id, count(*) AS clicks FROM decoded WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, user_id) AS INTEGER) AS rank, user_id, clicks
FROM c ORDER BY clicks DESC, user_id LIMIT 10"""

SESSION_NAVIGATION_PATHS_SQL = f"""WITH s AS ({CLICK_SESSIONS_SQL})
SELECT begin_navigation, end_navigation, count(*) AS sessions FROM s GROUP BY ALL"""

SESSION_DURATION_BY_DEVICE_SQL = f"""WITH s AS ({CLICK_SESSIONS_SQL})
SELECT device, count(*) AS sessions, avg(duration) AS avg_duration, max(duration) AS max_duration
FROM s GROUP BY device"""

MOVEMENT_SEGMENT_COUNTS_SQL = f"""WITH {MOVEMENTS_CTE}
SELECT segment, location, count(*) AS movements, count(DISTINCT user_id) AS users
FROM decoded GROUP BY ALL"""

CLICK_DELIVERY_LAG_SQL = f"""WITH {CLICKS_CTE},
w AS (SELECT *, {_WINDOW.format(ts="client_timestamp")},
             (epoch_us(msg_ts) - epoch_us(client_timestamp)) / 1000000.0 AS lag
      FROM decoded WHERE client_timestamp IS NOT NULL)
SELECT window_start, window_end, count(*) AS clicks, count(*) FILTER (WHERE lag > 600) AS late_clicks,
       max(lag) AS max_lag_seconds
FROM w GROUP BY ALL"""

_PAIRS = """SELECT m.user_id AS movement_user_id, m.location, m.segment, m.user_timestamp,
       c.user_id AS click_user_id, c.device, c.click_location, c.client_event, c.client_timestamp
FROM moves m JOIN clicks c
  ON c.click_location = m.location
 AND c.client_timestamp >= m.user_timestamp
 AND c.client_timestamp <= m.user_timestamp + INTERVAL 1 HOUR"""

#: The common tables ``clicks`` and ``moves``.
BOTH_CTE = f"""{CLICKS_CTE},
clicks AS (SELECT * FROM decoded),
{MOVEMENTS_CTE.replace("raw AS", "mraw AS").replace("FROM raw", "FROM mraw").replace("obj AS", "mobj AS").replace("FROM obj", "FROM mobj").replace("decoded AS", "moves AS")}"""

CLICKS_AFTER_MOVEMENTS_SQL = f"""WITH {BOTH_CTE}
{_PAIRS}"""

CLICKS_AFTER_MOVEMENTS_SAME_USER_SQL = CLICKS_AFTER_MOVEMENTS_SQL + "\n AND c.user_id = m.user_id"

_LAST_MOVEMENT = """LEFT JOIN LATERAL (
  SELECT segment, location, user_timestamp FROM moves m
  WHERE m.user_id = c.user_id AND m.user_timestamp <= c.{time}
  ORDER BY m.user_timestamp DESC, m.msg_ts DESC, m.topic_partition DESC, m.msg_offset DESC LIMIT 1) m ON true"""

CLICKS_WITH_USER_SEGMENT_SQL = f"""WITH {BOTH_CTE}
SELECT c.topic_partition, c.msg_offset, c.user_id, c.device, c.click_location, c.client_event, c.client_timestamp,
       m.segment, m.location AS movement_location, m.user_timestamp
FROM clicks c {_LAST_MOVEMENT.format(time="client_timestamp")}"""

_FIRST_COPIES = """SELECT * FROM decoded
WHERE user_id IS NOT NULL AND device IS NOT NULL AND click_location IS NOT NULL
  AND client_event IS NOT NULL AND client_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_key, msg_value ORDER BY msg_ts, topic_partition, msg_offset) = 1"""

CLICK_HISTORY_SQL = f"""WITH {CLICKS_CTE}
SELECT topic_partition, msg_offset, msg_ts, user_id, device, click_location, client_event, client_timestamp
FROM ({_FIRST_COPIES})"""

#: Visits over the common table ``source``.
_VISITS = """steps AS (SELECT *, CASE WHEN client_timestamp - lag(client_timestamp) OVER w <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS opens
  FROM source WHERE user_id IS NOT NULL AND client_timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY user_id, device ORDER BY client_timestamp, client_event NULLS FIRST)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_id, device ORDER BY client_timestamp, client_event NULLS FIRST
                                        ROWS UNBOUNDED PRECEDING) AS visit FROM steps),
visits AS (SELECT user_id, device, min(client_timestamp) AS visit_start, max(client_timestamp) AS visit_end, count(*) AS event_count,
       (list(client_event ORDER BY client_timestamp, client_event NULLS FIRST))[1] AS begin_navigation,
       (list(client_event ORDER BY client_timestamp, client_event NULLS FIRST))[-1] AS end_navigation,
       CAST(round(CAST(epoch_us(max(client_timestamp)) - epoch_us(min(client_timestamp)) AS DECIMAL(20,0)) / 60000000, 2) AS DOUBLE) AS duration
  FROM numbered GROUP BY user_id, device, visit)"""

CLICK_VISITS_SQL = f"""WITH {CLICKS_CTE},
source AS (SELECT * FROM decoded),
{_VISITS}
SELECT * FROM visits"""

_GOOD_CLOCK = "client_timestamp <= msg_ts + INTERVAL 10 MINUTE"

SEGMENT_ENGAGEMENT_REPORT_SQL = f"""WITH {BOTH_CTE},
source AS (SELECT * FROM ({_FIRST_COPIES}) WHERE {_GOOD_CLOCK}),
{_VISITS}
SELECT CAST(c.visit_start AS DATE) AS day, m.segment, count(DISTINCT c.user_id) AS users, count(*) AS visits,
       CAST(sum(c.event_count) AS BIGINT) AS clicks, avg(c.duration) AS avg_visit_minutes
FROM visits c {_LAST_MOVEMENT.format(time="visit_start")}
GROUP BY ALL"""

USER_RETENTION_SQL = f"""WITH {CLICKS_CTE},
active AS (SELECT DISTINCT user_id, CAST(client_timestamp AS DATE) AS day FROM decoded
           WHERE user_id IS NOT NULL AND {_GOOD_CLOCK}),
cohorts AS (SELECT user_id, min(day) AS first_day FROM active GROUP BY user_id),
sizes AS (SELECT first_day, count(*) AS cohort_users FROM cohorts GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_after, cohort_users, count(*) AS active_users,
       count(*) / cohort_users AS share
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (first_day)
GROUP BY first_day, day, cohort_users"""

#: Stays that have ended two hours before the latest movement.
SEGMENT_DWELL_SQL = f"""WITH {MOVEMENTS_CTE},
usable AS (SELECT DISTINCT user_id, user_timestamp AS moment, location, segment FROM decoded
           WHERE user_id IS NOT NULL AND user_timestamp BETWEEN msg_ts - INTERVAL 2 HOUR AND msg_ts),
steps AS (SELECT *, lead(moment) OVER w AS next_at,
    CASE WHEN moment - lag(moment) OVER w <= INTERVAL 24 HOUR AND location IS NOT DISTINCT FROM lag(location) OVER w
              AND segment IS NOT DISTINCT FROM lag(segment) OVER w THEN 0 ELSE 1 END AS opens
  FROM usable WINDOW w AS (PARTITION BY user_id ORDER BY moment, location NULLS FIRST, segment NULLS FIRST)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY moment, location NULLS FIRST, segment NULLS FIRST
                                        ROWS UNBOUNDED PRECEDING) AS stay FROM steps),
stays AS (SELECT user_id, any_value(segment) AS segment, any_value(location) AS location, min(moment) AS started_at,
    max(moment) AS last_at, (list(next_at ORDER BY moment, location NULLS FIRST, segment NULLS FIRST))[-1] AS next_at FROM numbered GROUP BY user_id, stay),
ends AS (SELECT user_id, segment, location, started_at,
    CASE WHEN next_at - last_at <= INTERVAL 24 HOUR THEN next_at ELSE last_at + INTERVAL 24 HOUR END AS ended_at,
    COALESCE(next_at - last_at > INTERVAL 24 HOUR, true) AS timed_out FROM stays)
SELECT user_id, segment, location, started_at, ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0 AS dwell_minutes, timed_out
FROM ends WHERE ended_at <= (SELECT max(moment) - INTERVAL 2 HOUR FROM usable)"""
