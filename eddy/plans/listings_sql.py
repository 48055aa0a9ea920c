"""DuckDB SQL stating what the listing jobs return."""

LISTINGS_PER_PLATFORM_SQL = """SELECT NULLIF(regexp_replace(platform, '\\s+$', ''), '') AS platform,
       count(*) AS listings
FROM listings GROUP BY 1"""

COUNT_MATCHING_LISTINGS_SQL = """SELECT count(*) FILTER (WHERE regexp_replace(platform, '\\s+$', '') = 'AIRBNB') AS count
FROM listings"""
