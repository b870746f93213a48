"""Run-log jobs over the ``run_log`` table (one row per line of the text log)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maltflow.operators import logs as L
from maltflow.session import fresh_folder
from maltflow.sources.tables import run_log


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return run_log(spark, root).select("log_file", "line_no", "line")


def run_log_entries(spark: SparkSession, root: str) -> DataFrame:
    """The text run log as a table of entries with time, layer, level and message."""
    return L.log_entries(_lines(spark, root))


def log_level_counts_by_layer_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily count of log entries per layer and level."""
    return L.level_counts_by_day(_lines(spark, root))


def layer_run_durations(spark: SparkSession, root: str) -> DataFrame:
    """Start, end, size and outcome of each layer run recorded in the log."""
    return L.layer_runs(_lines(spark, root))


def repeated_log_entries(spark: SparkSession, root: str) -> DataFrame:
    """Log lines written several times in a row (the trace of duplicated handlers)."""
    return L.repeated_lines(_lines(spark, root))


def log_error_events(spark: SparkSession, root: str) -> DataFrame:
    """Error entries with their multi-line error text joined into one message."""
    return L.error_events(_lines(spark, root))


def log_message_templates(spark: SparkSession, root: str) -> DataFrame:
    """Log messages grouped into templates (quoted names and numbers masked), counted."""
    return L.message_templates(_lines(spark, root))


def run_log_merge(spark: SparkSession, root: str) -> DataFrame:
    """The log files of all worker nodes as one file in order of time, read back with its line numbers."""
    folder = fresh_folder(spark, "merged-log")
    L.write_merged(run_log(spark, root), folder)
    return L.log_scan(spark, folder).select("line_no", L.drop_carriage_return("line").alias("line"))


# Lines as entries, in DuckDB: the time, then the layer up to the first ' - ',
# then a level and ' - ', then the message; the same rules as the parser above.
LOG_LINES_SQL = r"""
WITH raw AS (
  SELECT log_file, line_no, line,
         CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS text
  FROM run_log
), cut AS (
  SELECT *, regexp_full_match(substr(text, 1, 26), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} - ') AS timed,
         substr(text, 27) AS rest
  FROM raw
), lay AS (
  SELECT *, CASE WHEN timed AND strpos(rest, ' - ') > 1 THEN substr(rest, 1, strpos(rest, ' - ') - 1) END AS layer0,
         CASE WHEN timed AND strpos(rest, ' - ') > 1 THEN substr(rest, strpos(rest, ' - ') + 3) END AS rest2
  FROM cut
), lev AS (
  SELECT *, CASE WHEN starts_with(rest2, 'DEBUG - ') THEN 'DEBUG' WHEN starts_with(rest2, 'INFO - ') THEN 'INFO'
                 WHEN starts_with(rest2, 'WARNING - ') THEN 'WARNING' WHEN starts_with(rest2, 'ERROR - ') THEN 'ERROR'
                 WHEN starts_with(rest2, 'CRITICAL - ') THEN 'CRITICAL' END AS level0
  FROM lay
), lines AS (
  SELECT log_file, line_no, line, text, level0 IS NOT NULL AS is_entry,
         regexp_full_match(text, '\s*') AS is_blank,
         CASE WHEN level0 IS NOT NULL THEN substr(text, 1, 23) END AS time_text,
         CASE WHEN level0 IS NOT NULL
              THEN CAST(try_strptime(substr(text, 1, 23), '%Y-%m-%d %H:%M:%S,%g') AS TIMESTAMPTZ) END AS ts,
         CASE WHEN level0 IS NOT NULL THEN layer0 END AS layer, level0 AS level,
         CASE WHEN level0 IS NOT NULL THEN substr(rest2, length(level0) + 4) END AS message
  FROM lev
)
"""

RUN_LOG_ENTRIES_SQL = LOG_LINES_SQL + """
SELECT log_file, line_no, ts, layer, level, CASE WHEN is_entry THEN message ELSE text END AS message
FROM lines WHERE NOT is_blank
"""

LOG_LEVEL_COUNTS_BY_LAYER_DAY_SQL = LOG_LINES_SQL + """
SELECT CAST(substr(time_text, 1, 10) AS DATE) AS day, layer, level, CAST(count(*) AS BIGINT) AS entries
FROM lines WHERE is_entry AND ts IS NOT NULL GROUP BY 1, 2, 3
"""

LOG_MESSAGE_TEMPLATES_SQL = LOG_LINES_SQL + """
SELECT layer, level, regexp_replace(regexp_replace(message, '''[^'']*''', '<s>', 'g'), '[0-9]+', '<n>', 'g') AS template,
       CAST(count(*) AS BIGINT) AS entries, min(ts) AS first_ts, max(ts) AS last_ts
FROM lines WHERE is_entry GROUP BY 1, 2, 3
"""

LOG_ERROR_EVENTS_SQL = LOG_LINES_SQL + """
, owned AS (
  SELECT *, max(CASE WHEN is_entry OR is_blank THEN line_no END)
              OVER (PARTITION BY log_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS owner
  FROM lines
), more AS (
  SELECT log_file, owner, list(text ORDER BY line_no) AS texts
  FROM owned WHERE NOT is_entry AND NOT is_blank AND owner IS NOT NULL GROUP BY log_file, owner
)
SELECT l.log_file, l.line_no, l.ts, l.layer,
       array_to_string(list_concat([l.message], coalesce(m.texts, [])), chr(10)) AS message,
       CAST(1 + coalesce(len(m.texts), 0) AS INTEGER) AS lines
FROM lines l LEFT JOIN more m ON m.log_file = l.log_file AND m.owner = l.line_no
WHERE l.is_entry AND l.level = 'ERROR'
"""

REPEATED_LOG_ENTRIES_SQL = LOG_LINES_SQL + """
, marked AS (
  SELECT *, lag(line) OVER (PARTITION BY log_file ORDER BY line_no) AS prev,
            lag(line_no) OVER (PARTITION BY log_file ORDER BY line_no) AS prev_no
  FROM lines
), starts AS (
  SELECT *, max(CASE WHEN prev IS NULL OR prev_no <> line_no - 1 OR prev <> line THEN line_no END)
              OVER (PARTITION BY log_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_line_no
  FROM marked WHERE NOT is_blank
)
SELECT log_file, first_line_no, CAST(count(*) AS BIGINT) AS copies, any_value(line) AS line
FROM starts GROUP BY log_file, first_line_no HAVING count(*) >= 2
"""

LAYER_RUN_DURATIONS_SQL = LOG_LINES_SQL + """
, marked AS (
  SELECT *, lag(line) OVER (PARTITION BY log_file ORDER BY line_no) AS prev,
            lag(line_no) OVER (PARTITION BY log_file ORDER BY line_no) AS prev_no
  FROM lines
), counted AS (
  SELECT * FROM marked
  WHERE is_entry AND ts IS NOT NULL AND NOT (prev IS NOT NULL AND prev_no = line_no - 1 AND prev = line)
), runs AS (
  SELECT *, max(CASE WHEN contains(message, 'started') THEN line_no END)
              OVER (PARTITION BY log_file, layer ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS start_line_no
  FROM counted
)
SELECT log_file, layer, start_line_no, arg_min(ts, line_no) AS started_at, arg_max(ts, line_no) AS ended_at,
       CAST(count(*) AS BIGINT) AS entries, CAST(count(*) FILTER (WHERE level = 'ERROR') AS BIGINT) AS errors,
       count(*) FILTER (WHERE level = 'ERROR') > 0 AS failed
FROM runs WHERE start_line_no IS NOT NULL GROUP BY log_file, layer, start_line_no
"""

RUN_LOG_MERGE_SQL = r"""
WITH own AS (
  SELECT *, CASE WHEN regexp_full_match(substr(line, 1, 23), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}')
                 THEN try_strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') END AS own_time
  FROM run_log
), timed AS (
  SELECT *, last_value(own_time IGNORE NULLS) OVER (
              PARTITION BY log_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS moment
  FROM own
), pieces AS (
  SELECT moment, log_file, line_no, line_id, unnest(string_split(line, chr(10))) AS text,
         generate_subscripts(string_split(line, chr(10)), 1) AS piece
  FROM timed
)
SELECT row_number() OVER (ORDER BY moment NULLS FIRST, log_file, line_no, line_id, piece) AS line_no,
       CASE WHEN ends_with(text, chr(13)) THEN substr(text, 1, length(text) - 1) ELSE text END AS line
FROM pieces
"""
