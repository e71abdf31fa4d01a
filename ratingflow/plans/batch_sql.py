"""The batch jobs written as DuckDB SQL over the same tables.

Each constant states, in plain SQL over the tables registered as views under
their own names, what the job of the same name in :mod:`ratingflow.plans.batch`
returns. The test suite runs both and compares them row by row.
"""

from __future__ import annotations

# Characters ignored around numeric fields: space, tab, carriage return.
_PAD = "' ' || chr(9) || chr(13)"


def _int(x: str, kind: str = "INTEGER") -> str:
    t = f"trim({x}, {_PAD})"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {kind}) END)"


def _date(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({x}, '%Y-%m-%d') END)")


def _fields(f: str) -> str:
    return (f"{_date(f + '[1]')} AS rated_at, {_int(f + '[2]')} AS item_id, "
            f"{f}[3] AS user_id, {_int(f + '[4]')} AS rating")


def _window(ts: str, width: int = 2592000) -> str:
    e = f"CAST(epoch({ts}) AS BIGINT)"
    return f"({e} - ((({e} % {width}) + {width}) % {width}))"


def _unquote(t: str, doubled: str = "'\"\"'") -> str:
    return (f"(CASE WHEN length({t}) >= 2 AND starts_with({t}, '\"') AND ends_with({t}, '\"') "
            f"THEN replace(substr({t}, 2, length({t}) - 2), {doubled}, '\"') ELSE {t} END)")


PARSED = f"""parsed AS (
  SELECT "partition", "offset", v, len(f) AS n_fields, {_fields('f')}
  FROM (SELECT "partition", "offset", decode(value) AS v, string_split(decode(value), ',') AS f
        FROM rating_messages)
)"""

CATALOG = f"""catalog_lines AS (
  SELECT line_no, line, p1, p2,
         {_int('substr(line, 1, p1 - 1)')} AS item_id,
         {_int('substr(line, p1 + 1, p2 - 1)')} AS release_year,
         substr(line, p1 + p2 + 1) AS raw_title
  FROM (SELECT line_no, line, position(',' IN line) AS p1,
               position(',' IN substr(line, position(',' IN line) + 1)) AS p2
        FROM movie_titles)
), catalog AS (
  SELECT item_id, release_year, nullif({_unquote('raw_title')}, '') AS title
  FROM catalog_lines
  WHERE p1 > 0 AND p2 > 0 AND item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no) = 1
)"""

FILE_ROWS = f"""file_rows AS (
  SELECT file_path, line_no, {_fields('f')}
  FROM (SELECT file_path, line_no, string_split(line, ',') AS f FROM rating_files
        WHERE line_no > 1 AND line <> '')
)"""

ROLLUP_OF = """SELECT {w} AS window_start, item_id, any_value(title) AS title,
       count(*) AS rating_count, CAST(sum(rating) AS BIGINT) AS rating_sum,
       count(DISTINCT rating) AS unique_rating_count
FROM {src} JOIN catalog USING (item_id)
WHERE rated_at IS NOT NULL AND item_id IS NOT NULL
GROUP BY 1, 2"""

ROLLUP = f"""rollup AS ({ROLLUP_OF.format(w=_window('rated_at'), src='parsed')})"""

SPLIT = f"""split AS (
  SELECT *, reason IS NULL AS accepted FROM (
    SELECT *, CASE
      WHEN title IS NULL THEN 'null_title'
      WHEN length(title) > 128 THEN 'long_title'
      WHEN length(CAST(item_id AS VARCHAR)) > 32 THEN 'long_id'
      WHEN rating_sum IS NULL THEN 'null_sum'
      WHEN rating_count NOT BETWEEN -2147483648 AND 2147483647
        OR rating_sum NOT BETWEEN -2147483648 AND 2147483647
        OR unique_rating_count NOT BETWEEN -2147483648 AND 2147483647 THEN 'count_range'
    END AS reason FROM rollup)
), fresh AS (
  SELECT window_start, CAST(item_id AS VARCHAR) AS movie_id, title,
         CAST(rating_count AS INTEGER) AS rating_count, CAST(rating_sum AS INTEGER) AS rating_sum,
         CAST(unique_rating_count AS INTEGER) AS unique_rating_count
  FROM split WHERE accepted
)"""


def _sliding(src: str, days: int) -> str:
    return f"""stats AS (
  SELECT window_start, window_start + INTERVAL {days} DAY AS window_end, item_id,
         count(*) AS rating_count, avg(rating) AS rating_mean
  FROM (SELECT CAST(rated_at AS DATE) - CAST(k AS INTEGER) AS d, item_id, rating
        FROM {src} JOIN catalog USING (item_id), range({days}) AS t(k)
        WHERE rated_at IS NOT NULL AND item_id IS NOT NULL) AS c(d, item_id, rating)
  CROSS JOIN LATERAL (SELECT CAST(d AS TIMESTAMP) AS window_start)
  GROUP BY ALL
)"""


def _anomalies(src: str, days: int, min_count: int, min_mean: float) -> str:
    return f"""WITH {PARSED}, {CATALOG}, {FILE_ROWS}, {_sliding(src, days)}
SELECT window_start, window_end, item_id, title, release_year, rating_count, rating_mean
FROM stats JOIN catalog USING (item_id)
WHERE rating_count >= {min_count} AND rating_mean >= {min_mean}"""


def _alert_text(prefix: str = "") -> str:
    return (f"strftime({prefix}window_start, '%Y-%m-%d %H:%M:%S') || ',' || "
            f"strftime({prefix}window_end, '%Y-%m-%d %H:%M:%S') || ',' || {prefix}title || ',' || "
            f"CAST({prefix}rating_count AS VARCHAR) || ',' || CAST({prefix}rating_mean AS VARCHAR)")


def _report_date(d: str) -> str:
    return f"upper(strftime({d}, '%Y-%B-%-d'))"


def _report_line(prefix: str = "") -> str:
    start = f"CAST(to_timestamp({prefix}window_start) AT TIME ZONE 'UTC' AS DATE)"
    sep = "' ' || chr(9) || ' '"
    return (f"{_report_date(start)} || ' - ' || {_report_date(start + ' + 30')} || {sep} || "
            f"{prefix}title || '(' || {prefix}movie_id || ')' || {sep} || "
            f"CAST({prefix}rating_count AS VARCHAR) || {sep} || CAST({prefix}rating_sum AS VARCHAR)"
            f" || {sep} || CAST({prefix}unique_rating_count AS VARCHAR)")


_NEWEST_ORDER = "window_start DESC, TRY_CAST(movie_id AS DECIMAL(38,0)) ASC NULLS LAST, movie_id"

PARSE_RATING_MESSAGES_SQL = f"""WITH {PARSED}
SELECT "partition", "offset", rated_at, item_id, user_id, rating FROM parsed"""

RATING_PARSE_QUARANTINE_SQL = f"""WITH {PARSED}
SELECT "partition", "offset", v AS raw_value, CASE
  WHEN v IS NULL THEN 'null_value'
  WHEN n_fields <> 4 THEN 'field_count'
  WHEN rated_at IS NULL THEN 'bad_date'
  WHEN item_id IS NULL THEN 'bad_item'
  WHEN rating IS NULL THEN 'bad_rating'
  WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_range' END AS reason
FROM parsed
WHERE v IS NULL OR n_fields <> 4 OR rated_at IS NULL OR item_id IS NULL OR rating IS NULL
   OR rating NOT BETWEEN 1 AND 5"""

SCAN_TITLE_CATALOG_SQL = f"""WITH {CATALOG}
SELECT item_id, release_year, title FROM catalog"""

CATALOG_REJECTS_SQL = f"""WITH {CATALOG}
SELECT line_no, line, CASE WHEN p1 = 0 OR p2 = 0 OR item_id IS NULL THEN 'bad_id'
                          ELSE 'duplicate_id' END AS reason
FROM catalog_lines
WHERE p1 = 0 OR p2 = 0 OR item_id IS NULL
   OR line_no > (SELECT min(c.line_no) FROM catalog_lines c
                 WHERE c.item_id = catalog_lines.item_id AND c.p1 > 0 AND c.p2 > 0)"""

RATING_ROLLUP_SQL = f"""WITH {PARSED}, {CATALOG}, {ROLLUP}
SELECT * FROM rollup"""

RATING_ROLLUP_FROM_FILES_SQL = f"""WITH {FILE_ROWS}, {CATALOG}
{ROLLUP_OF.format(w=_window('rated_at'), src='file_rows')}"""

ROLLUP_CONSTRAINT_SPLIT_SQL = f"""WITH {PARSED}, {CATALOG}, {ROLLUP}, {SPLIT}
SELECT window_start, item_id, title, rating_count, rating_sum, unique_rating_count,
       accepted, reason FROM split"""

SLIDING_RATING_STATS_SQL = f"""WITH {PARSED}, {CATALOG}, {_sliding('parsed', 7)}
SELECT window_start, window_end, item_id, rating_count, rating_mean FROM stats"""

RATING_ANOMALIES_DAILY_SQL = _anomalies("parsed", 1, 2, 2.0)
RATING_ANOMALIES_WEEKLY_SQL = _anomalies("parsed", 7, 25, 2.8)
RATING_ANOMALIES_QUIET_SQL = _anomalies("parsed", 30, 70, 4.0)
RATING_ANOMALIES_FROM_FILES_SQL = _anomalies("file_rows", 1, 2, 2.0)

ANOMALY_ALERT_MESSAGES_SQL = f"""SELECT window_start, item_id, {_alert_text()} AS value
FROM ({RATING_ANOMALIES_DAILY_SQL})"""

ANOMALY_COUNTS_PER_ITEM_SQL = f"""SELECT item_id, any_value(title) AS title, count(*) AS alert_windows,
       min(window_start) AS first_window, max(window_start) AS last_window
FROM ({RATING_ANOMALIES_DAILY_SQL}) GROUP BY item_id"""

ANOMALY_PRESET_COMPARISON_SQL = f"""WITH presets(preset, window_days, min_count, min_mean) AS (
  VALUES ('frequent', 1, 2, 2.0::DOUBLE), ('weekly', 7, 25, 2.8::DOUBLE), ('quiet', 30, 70, 4.0::DOUBLE)
), hits AS (
  SELECT 'frequent' AS preset, * FROM ({RATING_ANOMALIES_DAILY_SQL})
  UNION ALL SELECT 'weekly', * FROM ({RATING_ANOMALIES_WEEKLY_SQL})
  UNION ALL SELECT 'quiet', * FROM ({RATING_ANOMALIES_QUIET_SQL})
)
SELECT p.preset, p.window_days, p.min_count, p.min_mean, count(h.item_id) AS anomalies,
       count(DISTINCT h.item_id) AS items, max(h.rating_count) AS max_rating_count
FROM presets p LEFT JOIN hits h USING (preset)
GROUP BY ALL"""

_CATALOG_RATINGS = "parsed JOIN catalog USING (item_id) WHERE rated_at IS NOT NULL"

DAILY_RATING_VOLUME_SQL = f"""WITH {PARSED}, {CATALOG}
SELECT CAST(rated_at AS DATE) AS day, count(*) AS ratings, count(DISTINCT item_id) AS items,
       avg(rating) AS rating_mean
FROM {_CATALOG_RATINGS} GROUP BY 1"""

WINDOW_RATING_TOTALS_SQL = f"""WITH {PARSED}, {CATALOG}
SELECT {_window('rated_at')} AS window_start, {_window('rated_at')} + 2592000 AS window_end,
       count(DISTINCT item_id) AS items, count(*) AS ratings, avg(rating) AS rating_mean
FROM {_CATALOG_RATINGS} GROUP BY 1, 2"""

ITEM_LIFETIME_SUMMARY_SQL = f"""WITH {PARSED}, {CATALOG}
SELECT item_id, any_value(title) AS title, any_value(release_year) AS release_year,
       count(*) AS ratings, avg(rating) AS rating_mean,
       CAST(min(rated_at) AS DATE) AS first_day, CAST(max(rated_at) AS DATE) AS last_day
FROM {_CATALOG_RATINGS} GROUP BY item_id"""

ITEM_RATING_HISTOGRAM_SQL = f"""WITH {PARSED}, {CATALOG}
SELECT item_id, rating, count(*) AS ratings,
       count(*) / sum(count(*)) OVER (PARTITION BY item_id) AS share
FROM parsed JOIN catalog USING (item_id) GROUP BY item_id, rating"""

UNMATCHED_ITEM_RATINGS_SQL = f"""WITH {PARSED}, {CATALOG}
SELECT {_window('rated_at')} AS window_start, item_id, count(*) AS ratings
FROM parsed WHERE rated_at IS NOT NULL
  AND (item_id IS NULL OR item_id NOT IN (SELECT item_id FROM catalog))
GROUP BY 1, 2"""

APPROX_DISTINCT_RATERS_SQL = f"""WITH {PARSED}, {CATALOG}
SELECT {_window('rated_at')} AS window_start, item_id, count(DISTINCT user_id) AS raters
FROM {_CATALOG_RATINGS} GROUP BY 1, 2"""

TOP_ITEMS_NEWEST_WINDOW_SQL = f"""WITH {PARSED}, {CATALOG}, {ROLLUP}
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, item_id) AS INTEGER) AS position,
       window_start, item_id, title, rating_count
FROM rollup WHERE window_start = (SELECT max(window_start) FROM rollup)
ORDER BY rating_count DESC, item_id LIMIT 50"""

TOP_RATED_ITEMS_NEWEST_WINDOW_SQL = f"""WITH {PARSED}, {CATALOG}, w AS (
  SELECT {_window('rated_at')} AS window_start, item_id, any_value(title) AS title,
         count(*) AS rating_count, avg(rating) AS rating_mean
  FROM {_CATALOG_RATINGS} GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY rating_mean DESC, rating_count DESC, item_id) AS INTEGER)
         AS position, window_start, item_id, title, rating_count, rating_mean
FROM w WHERE window_start = (SELECT max(window_start) FROM w)
  AND rating_count >= 70 AND rating_mean IS NOT NULL
ORDER BY rating_mean DESC, rating_count DESC, item_id LIMIT 50"""

SCAN_RATING_FILES_SQL = f"""WITH {FILE_ROWS}
SELECT file_path, line_no, rated_at, item_id, user_id, rating FROM file_rows"""

RATING_FILE_HEADER_CHECK_SQL = f"""SELECT file_path, max(CASE WHEN line_no = 1 THEN line END) AS lost_line,
       count(*) AS line_count
FROM rating_files GROUP BY file_path
HAVING {_date("string_split(max(CASE WHEN line_no = 1 THEN line END), ',')[1]")} IS NOT NULL"""

RATING_FILE_PUBLISH_SQL = """SELECT file_path, line_no,
       CASE WHEN position(',' IN line) > 0 THEN substr(line, 1, position(',' IN line) - 1)
            ELSE line END AS key,
       line AS value
FROM rating_files WHERE line_no > 1"""

REPEATED_RATING_MESSAGES_SQL = """SELECT decode(value) AS value, count(*) AS copies,
       arg_min("partition", ("partition", "offset")) AS first_partition,
       arg_min("offset", ("partition", "offset")) AS first_offset
FROM rating_messages WHERE value IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2"""

OFFSET_GAP_REPORT_SQL = """SELECT "partition", "offset" + 1 AS first_missing, nxt - 1 AS last_missing,
       nxt - "offset" - 1 AS missing
FROM (SELECT "partition", "offset",
             lead("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS nxt
      FROM rating_messages)
WHERE nxt - "offset" > 1"""

RATING_LATENESS_PROFILE_SQL = f"""WITH {PARSED}, d AS (
  SELECT "partition", "offset", CAST(epoch(rated_at) AS BIGINT) // 86400 AS day
  FROM parsed WHERE rated_at IS NOT NULL
), l AS (
  SELECT "partition", day, max(day) OVER (PARTITION BY "partition" ORDER BY "offset"
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM d
)
SELECT "partition", CAST(greatest(coalesce(seen - day, 0), 0) AS INTEGER) AS lag_days,
       count(*) AS ratings
FROM l GROUP BY 1, 2"""

RATING_VALUE_PROFILE_SQL = f"""WITH {PARSED}
SELECT rating, count(*) AS messages, count(DISTINCT item_id) AS items, count(rated_at) AS dated
FROM parsed GROUP BY rating"""

_ALERT_PARTS = f"""alert_parts AS (
  SELECT "partition", "offset", v, p, len(p) AS n,
         {"try_strptime(p[1], '%Y-%m-%d %H:%M:%S')"} AS ws,
         {"try_strptime(p[2], '%Y-%m-%d %H:%M:%S')"} AS we,
         {_unquote("array_to_string(p[3:len(p) - 2], ',')", "'\\\"'")} AS t,
         CASE WHEN regexp_full_match(p[len(p) - 1], '[+-]?[0-9]+')
              THEN TRY_CAST(p[len(p) - 1] AS BIGINT) END AS c,
         CASE WHEN regexp_full_match(p[len(p)], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(p[len(p)] AS DOUBLE) END AS m
  FROM (SELECT "partition", "offset", decode(value) AS v, string_split(decode(value), ',') AS p
        FROM anomaly_feed)
), alerts AS (
  SELECT "partition", "offset", v, ok,
         CASE WHEN ok THEN ws END AS window_start, CASE WHEN ok THEN we END AS window_end,
         CASE WHEN ok THEN CAST(floor((epoch(we) - epoch(ws)) / 86400) AS INTEGER) END AS window_days,
         CASE WHEN ok THEN t END AS title, CASE WHEN ok THEN c END AS rating_count,
         CASE WHEN ok THEN m END AS rating_mean
  FROM (SELECT *, coalesce(n >= 5 AND ws IS NOT NULL AND we IS NOT NULL AND t IS NOT NULL
                           AND c IS NOT NULL AND m IS NOT NULL, false) AS ok FROM alert_parts)
)"""

ALERT_FEED_PARSE_SQL = f"""WITH {_ALERT_PARTS}
SELECT "partition", "offset", window_start, window_end, window_days, title, rating_count,
       rating_mean FROM alerts"""

ALERT_FEED_SUMMARY_SQL = f"""WITH {_ALERT_PARTS}
SELECT title, window_days, count(DISTINCT v) AS alerts, max(rating_count) AS max_rating_count,
       max(rating_mean) AS max_rating_mean, max(window_start) AS last_window
FROM alerts WHERE window_start IS NOT NULL GROUP BY title, window_days"""

STORED_ROLLUP_SCAN_SQL = f"""SELECT window_start, {_int('movie_id')} AS item_id, title, rating_count,
       rating_sum, unique_rating_count,
       to_timestamp(window_start) AS window_start_ts,
       to_timestamp(window_start + 2592000) AS window_end_ts
FROM rollup_store"""

ROLLUP_REPORT_LINES_SQL = f"""SELECT window_start, movie_id, {_report_line()} AS line FROM rollup_store"""

NEWEST_ROLLUP_ROWS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY {_NEWEST_ORDER}) AS INTEGER) AS position, *
FROM rollup_store ORDER BY {_NEWEST_ORDER} LIMIT 50"""

LATEST_RESULTS_REPORT_SQL = f"""SELECT position, window_start, movie_id, {_report_line()} AS line
FROM ({NEWEST_ROLLUP_ROWS_SQL})"""

REPORT_FROM_FRESH_ROLLUP_SQL = f"""WITH {PARSED}, {CATALOG}, {ROLLUP}, {SPLIT}
SELECT CAST(row_number() OVER (ORDER BY {_NEWEST_ORDER}) AS INTEGER) AS position,
       window_start, movie_id, {_report_line()} AS line
FROM fresh ORDER BY {_NEWEST_ORDER} LIMIT 50"""

STALE_STORED_TITLES_SQL = f"""WITH {CATALOG}
SELECT s.movie_id, s.title AS stored_title, c.title AS catalog_title, count(*) AS windows
FROM rollup_store s LEFT JOIN catalog c ON c.item_id = {_int('s.movie_id')}
WHERE c.title IS NULL OR c.title <> s.title
GROUP BY 1, 2, 3"""

ROLLUP_MERGE_PREVIEW_SQL = f"""WITH {PARSED}, {CATALOG}, {ROLLUP}, {SPLIT}
SELECT coalesce(s.window_start, f.window_start) AS window_start,
       coalesce(s.movie_id, f.movie_id) AS movie_id,
       CASE WHEN s.movie_id IS NULL THEN 'insert' WHEN f.movie_id IS NULL THEN 'keep'
            WHEN s.title IS DISTINCT FROM f.title OR s.rating_count IS DISTINCT FROM f.rating_count
              OR s.rating_sum IS DISTINCT FROM f.rating_sum
              OR s.unique_rating_count IS DISTINCT FROM f.unique_rating_count THEN 'update'
            ELSE 'same' END AS change,
       CAST(s.rating_count AS BIGINT) AS stored_count, CAST(f.rating_count AS BIGINT) AS fresh_count
FROM rollup_store s FULL OUTER JOIN fresh f
  ON s.window_start = f.window_start AND s.movie_id = f.movie_id"""

ROLLUP_UPSERT_MERGE_SQL = f"""WITH {PARSED}, {CATALOG}, {ROLLUP}, {SPLIT}
SELECT * FROM rollup_store s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.window_start = s.window_start
                  AND f.movie_id = s.movie_id)
UNION ALL SELECT * FROM fresh"""

STORED_ROLLUP_AUDIT_SQL = """SELECT 'null_value' AS rule, count(*) FILTER (
         WHERE window_start IS NULL OR movie_id IS NULL OR title IS NULL OR rating_count IS NULL
            OR rating_sum IS NULL OR unique_rating_count IS NULL) AS violations FROM rollup_store
UNION ALL
SELECT 'long_title', count(*) FILTER (WHERE length(title) > 128) FROM rollup_store
UNION ALL
SELECT 'repeated_key', count(*) FROM (SELECT 1 FROM rollup_store GROUP BY window_start, movie_id
                                      HAVING count(*) > 1)"""

LATE_RATING_IMPACT_SQL = f"""WITH {PARSED}, {CATALOG}, d AS (
  SELECT "partition", "offset", item_id, CAST(epoch(rated_at) AS BIGINT) // 86400 AS day
  FROM parsed WHERE rated_at IS NOT NULL
), s AS (
  SELECT *, max(day) OVER (PARTITION BY "partition" ORDER BY "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM d
)
SELECT day * 86400 - (day * 86400) % 2592000 AS window_start, count(*) AS ratings,
       count(*) FILTER (WHERE day * 86400 - (day * 86400) % 2592000 + 2592000 <= (seen - 1) * 86400)
         AS late_ratings,
       count(*) FILTER (WHERE day * 86400 - (day * 86400) % 2592000 + 2592000 <= (seen - 1) * 86400)
         / count(*) AS late_share
FROM s WHERE item_id IN (SELECT item_id FROM catalog) GROUP BY 1"""

ALERT_FEED_RECONCILIATION_SQL = f"""WITH {_ALERT_PARTS}, feed AS (
  SELECT DISTINCT window_start, window_days, title, rating_count, rating_mean FROM alerts
  WHERE window_start IS NOT NULL
), fresh AS (
  SELECT DISTINCT window_start, 1 AS window_days, title, rating_count, rating_mean
  FROM ({RATING_ANOMALIES_DAILY_SQL}) WHERE title IS NOT NULL
  UNION
  SELECT window_start, 7, title, rating_count, rating_mean
  FROM ({RATING_ANOMALIES_WEEKLY_SQL}) WHERE title IS NOT NULL
  UNION
  SELECT window_start, 30, title, rating_count, rating_mean
  FROM ({RATING_ANOMALIES_QUIET_SQL}) WHERE title IS NOT NULL
)
SELECT coalesce(f.window_start, r.window_start) AS window_start,
       coalesce(f.window_days, r.window_days) AS window_days, coalesce(f.title, r.title) AS title,
       coalesce(f.rating_count, r.rating_count) AS rating_count,
       coalesce(f.rating_mean, r.rating_mean) AS rating_mean,
       CASE WHEN f.title IS NOT NULL AND r.title IS NOT NULL THEN 'confirmed'
            WHEN f.title IS NOT NULL THEN 'feed_only' ELSE 'missing' END AS status
FROM feed f FULL OUTER JOIN fresh r
  ON f.window_start = r.window_start AND f.window_days = r.window_days AND f.title = r.title
 AND f.rating_count = r.rating_count AND f.rating_mean = r.rating_mean"""

ANOMALY_EPISODES_SQL = f"""WITH hits AS ({RATING_ANOMALIES_QUIET_SQL}), firsts AS (
  SELECT *, coalesce(window_start > max(window_end) OVER (PARTITION BY item_id ORDER BY window_start
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS is_first FROM hits
), numbered AS (
  SELECT *, count(*) FILTER (is_first) OVER (PARTITION BY item_id ORDER BY window_start) AS episode FROM firsts
)
SELECT item_id, any_value(title) AS title, min(window_start) AS episode_start, max(window_end) AS episode_end,
       count(*) AS alerts, max(rating_count) AS peak_count, max(rating_mean) AS peak_mean
FROM numbered GROUP BY item_id, episode"""

RATER_RETENTION_SQL = f"""WITH {PARSED}, {CATALOG}, active AS (
  SELECT DISTINCT user_id, {_window('rated_at')} AS window_start
  FROM {_CATALOG_RATINGS} AND user_id IS NOT NULL
), cohorts AS (SELECT user_id, min(window_start) AS cohort_start FROM active GROUP BY 1),
sizes AS (SELECT cohort_start, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_start, window_start, count(*) AS raters, cohort_size, count(*) / cohort_size AS share
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_start)
GROUP BY cohort_start, window_start, cohort_size"""

ALERT_EVIDENCE_CHECK_SQL = f"""WITH {PARSED}, {CATALOG}, hits AS ({RATING_ANOMALIES_DAILY_SQL}), once AS (
  SELECT rated_at AS window_start, item_id, v, any_value(rating) AS rating, any_value(user_id) AS user_id
  FROM parsed WHERE rated_at IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT window_start, item_id, rating_count, count(*) AS distinct_count, avg(rating) AS distinct_mean,
       count(DISTINCT user_id) AS raters, coalesce(count(*) >= 2 AND avg(rating) >= 2.0, false) AS stands
FROM hits JOIN once USING (window_start, item_id) GROUP BY 1, 2, 3"""

NEXT_CATALOG = (CATALOG.replace("catalog_lines", "next_lines").replace("catalog AS", "next_catalog AS")
                .replace("FROM movie_titles", "FROM movie_titles_next"))

CATALOG_CHANGE_LOG_SQL = f"""WITH {CATALOG}, {NEXT_CATALOG}, old AS (SELECT *, true AS here FROM catalog),
new AS (SELECT *, true AS here FROM next_catalog), pairs AS (
  SELECT item_id, old.title AS old_title, new.title AS new_title, old.release_year AS old_year,
         new.release_year AS new_year, old.here AS in_old, new.here AS in_new
  FROM old FULL JOIN new USING (item_id)
)
SELECT item_id, change, old_title, new_title, old_year, new_year FROM (
  SELECT 'added' AS change, * FROM pairs WHERE in_old IS NULL
  UNION ALL SELECT 'removed', * FROM pairs WHERE in_new IS NULL
  UNION ALL SELECT 'retitled', * FROM pairs WHERE in_old AND in_new AND old_title IS DISTINCT FROM new_title
  UNION ALL SELECT 'redated', * FROM pairs WHERE in_old AND in_new AND old_year IS DISTINCT FROM new_year)"""

STORED_TITLE_REFRESH_SQL = f"""WITH {NEXT_CATALOG}
SELECT window_start, movie_id, CASE WHEN length(n.title) <= 128 THEN n.title ELSE s.title END AS title,
       rating_count, rating_sum, unique_rating_count
FROM rollup_store s LEFT JOIN next_catalog n ON {_int('s.movie_id')} = n.item_id"""

# Each rater's current rating per item.
CURRENT = f"""WITH usable AS (
  SELECT m."timestamp" AS ts, p.* FROM (WITH {PARSED} SELECT * FROM parsed) p
  JOIN rating_messages m ON m."partition" = p."partition" AND m."offset" = p."offset"
  WHERE rated_at IS NOT NULL AND item_id IS NOT NULL AND user_id IS NOT NULL AND rating BETWEEN 1 AND 5
), firsts AS (
  SELECT user_id, item_id, rated_at, rating, min((ts, "partition", "offset")) AS first FROM usable GROUP BY ALL
)
SELECT user_id, item_id, rating, rated_at FROM firsts
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, first DESC) = 1"""

_SIMILAR = f"""current AS ({CURRENT}), {CATALOG}, likes AS (
  SELECT user_id, item_id FROM current JOIN catalog USING (item_id) WHERE rating >= 4
), likers AS (SELECT item_id, count(*) AS n FROM likes GROUP BY 1), pairs AS (
  SELECT a.item_id, b.item_id AS similar_id, count(*) AS shared_raters
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2
), similar_items AS (
  SELECT p.item_id, row_number() OVER (PARTITION BY p.item_id ORDER BY shared_raters / (a.n + b.n - shared_raters) DESC, similar_id) AS position,
         similar_id, c.title AS similar_title, shared_raters, shared_raters / (a.n + b.n - shared_raters) AS similarity
  FROM pairs p JOIN likers a ON a.item_id = p.item_id JOIN likers b ON b.item_id = similar_id
  JOIN catalog c ON c.item_id = similar_id QUALIFY position <= 10
)"""

SIMILAR_TITLES_SQL = f"""WITH {_SIMILAR} SELECT * FROM similar_items"""

TITLE_RECOMMENDATIONS_SQL = f"""WITH {_SIMILAR}, points AS (
  SELECT user_id, similar_id AS item_id, CAST(sum(11 - position) AS BIGINT) AS score
  FROM likes JOIN similar_items USING (item_id) GROUP BY 1, 2
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS position, item_id, title, score
FROM points ANTI JOIN current USING (user_id, item_id) JOIN catalog USING (item_id) QUALIFY position <= 10"""

RATING_SURGES_SQL = f"""WITH {PARSED}, {CATALOG}, daily AS (
  SELECT CAST(rated_at AS DATE) AS day, item_id, any_value(title) AS title, count(*) AS n, sum(rating) AS total, count(rating) AS rated
  FROM {_CATALOG_RATINGS} GROUP BY 1, 2
), compared AS (
  SELECT *, min(day) OVER (PARTITION BY item_id) AS first_day, coalesce(sum(n) OVER before, 0) AS usual,
         coalesce(sum(n * n) OVER before, 0) AS squares, sum(total) OVER before AS usual_total, sum(rated) OVER before AS usual_rated
  FROM daily WINDOW before AS (PARTITION BY item_id ORDER BY day RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT day, item_id, title, n AS rating_count, usual / 30 AS usual_count, total / nullif(rated, 0) AS rating_mean,
       usual_total / nullif(usual_rated, 0) AS usual_mean
FROM compared
WHERE day - first_day >= 30 AND 30 * n > usual AND (30 * n - usual) ** 2 > 9 * greatest(900, 30 * squares - usual * usual)"""
