"""The streaming jobs' end results written as DuckDB SQL over the same tables.

A stream that reads the whole ratings topic in one go ends with the batch
result, restricted in final mode to windows the watermark has closed: those
ending at or before the newest rating date minus one day.
"""

from __future__ import annotations

from ratingflow.plans import batch_sql as b
from ratingflow.plans.batch_sql import CATALOG, PARSED, ROLLUP, SPLIT

# Greatest rating date minus one day, in epoch seconds: the final watermark.
_WATERMARK = "(SELECT CAST(epoch(max(rated_at)) AS BIGINT) - 86400 FROM parsed)"

ROLLUP_STREAM_EARLY_SQL = f"""WITH {PARSED}, {CATALOG}, {ROLLUP}, {SPLIT}
SELECT * FROM fresh"""

ROLLUP_STREAM_FINAL_SQL = f"""WITH {PARSED}, {CATALOG}, {ROLLUP}, {SPLIT}
SELECT * FROM fresh WHERE window_start + 2592000 <= {_WATERMARK}"""

ANOMALY_ALERT_STREAM_SQL = f"""WITH {PARSED}
SELECT value FROM ({b.ANOMALY_ALERT_MESSAGES_SQL.replace('SELECT window_start, item_id,', 'SELECT window_end, ')})
WHERE CAST(epoch(window_end) AS BIGINT) <= {_WATERMARK}"""

ANOMALY_ALERT_STREAM_QUIET_SQL = f"""WITH {PARSED}
SELECT {b._alert_text()} AS value FROM ({b.RATING_ANOMALIES_QUIET_SQL})
WHERE CAST(epoch(window_end) AS BIGINT) <= {_WATERMARK}"""

RATING_ENGINE_FANOUT_SQL = ROLLUP_STREAM_EARLY_SQL

ALERT_FEED_READ_SQL = """SELECT decode(value) AS value FROM anomaly_feed"""

ROLLUP_STREAM_DRIFT_SQL = f"""WITH {PARSED}, {CATALOG}, {ROLLUP}, {SPLIT}
SELECT window_start, movie_id, 'same' AS status, CAST(rating_count AS BIGINT) AS stream_count,
       CAST(rating_count AS BIGINT) AS batch_count
FROM fresh"""

ROLLUP_STREAM_WITH_HISTORY_SQL = f"""WITH {PARSED}, {b.FILE_ROWS}, {CATALOG}, both_inputs AS (
  SELECT rated_at, item_id, rating FROM parsed UNION ALL SELECT rated_at, item_id, rating FROM file_rows
), rollup AS ({b.ROLLUP_OF.format(w=b._window('rated_at'), src='both_inputs')}), {SPLIT}
SELECT * FROM fresh"""

LANDING_TO_REPORT_SQL = f"""WITH {b.FILE_ROWS}, {CATALOG},
rollup AS ({b.ROLLUP_OF.format(w=b._window('rated_at'), src='file_rows')}), {SPLIT}
SELECT CAST(row_number() OVER (ORDER BY {b._NEWEST_ORDER}) AS INTEGER) AS position, window_start, movie_id,
       {b._report_line()} AS line
FROM fresh ORDER BY position LIMIT 50"""

CURRENT_RATINGS_SQL = b.CURRENT

# A new title replaces the old one if the table takes it; items missing from either catalog stay.
ROLLUP_STREAM_CATALOG_UPDATE_SQL = f"""WITH {PARSED}, {CATALOG.replace("catalog AS", "old_catalog AS")}, {b.NEXT_CATALOG}, catalog AS (
  SELECT item_id, CASE WHEN length(n.title) <= 128 THEN n.title ELSE coalesce(o.title, n.title) END AS title
  FROM old_catalog o FULL JOIN next_catalog n USING (item_id)
), {ROLLUP}, {SPLIT}
SELECT * FROM fresh"""
