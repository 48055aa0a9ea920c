"""DuckDB SQL stating what the number-stream summary jobs return."""

STREAM_SUMMARY_SQL = """SELECT stream_key, min(value) AS minimum, avg(value) AS mean, count(value) AS n
FROM readings GROUP BY stream_key"""

STREAM_SUMMARY_OVERALL_SQL = """SELECT min(value) AS minimum, avg(value) AS mean, count(value) AS n FROM readings"""

RUNNING_MIN_MEAN_SQL = """SELECT seq, stream_key, value,
  min(value) OVER w AS running_min, avg(value) OVER w AS running_mean, count(value) OVER w AS running_n
FROM readings
WINDOW w AS (PARTITION BY stream_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

READING_WINDOW_SUMMARY_SQL = """SELECT stream_key,
  make_timestamp(CAST(floor(epoch_us(emitted_at) / 600000000) AS BIGINT) * 600000000) AS window_start,
  make_timestamp(CAST(floor(epoch_us(emitted_at) / 600000000) AS BIGINT) * 600000000 + 600000000) AS window_end,
  min(value) AS minimum, avg(value) AS mean, count(value) AS n
FROM readings GROUP BY ALL"""

MEDIAN_ESTIMATE_SQL = """SELECT stream_key,
  list_reduce(list_prepend(NULL::DOUBLE, list(value ORDER BY seq) FILTER (WHERE value IS NOT NULL)),
              lambda m, x: CASE WHEN m IS NULL THEN x WHEN x > m THEN m + 1.0 WHEN x < m THEN m - 1.0 ELSE m END)
    AS median_estimate,
  count(value) AS n
FROM readings GROUP BY stream_key"""
