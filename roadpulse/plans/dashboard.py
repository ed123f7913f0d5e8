"""Jobs over the alert changelog: compaction, trailing ranges and dashboard figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import changelog as log_ops
from roadpulse.schemas import MEASURES
from roadpulse.session import new_run_folder, use_utc
from roadpulse.sources.changelog import read_changelog, write_batches
from roadpulse.sources.runs import finish_run, read_newest, run_folder
from roadpulse.sources.tables import ALERT_LOG, read_table


def alert_log(spark: SparkSession, root: str) -> DataFrame:
    """The landed changelog with window_start as a UTC timestamp."""
    use_utc(spark)
    return log_ops.parse_log(read_table(spark, root, ALERT_LOG))


def changelog_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Write the landed changelog as one CSV folder per batch and read it back with the fixed schema."""
    target = new_run_folder(spark, "changelog")
    write_batches(alert_log(spark, root).drop("line_no"), target)
    return read_changelog(spark, target)


def snapshot_changelog(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Compact a running counter's changelog folder into one Parquet table of newest totals per window.

    A counter logging every second leaves one small folder per micro-batch;
    dashboards over long runs read this snapshot (replaced on each run)
    instead of every folder.
    """
    use_utc(spark)
    folder = run_folder(out)
    log_ops.compact(read_changelog(spark, path)).write.parquet(f"{folder}/windows")
    finish_run(spark, out, folder)
    return read_newest(spark, out, "windows")


def compacted_windows(spark: SparkSession, root: str) -> DataFrame:
    """The newest running totals of each window."""
    return log_ops.compact(alert_log(spark, root)).select("window_start", "batch_id", *MEASURES)


def latest_window_per_batch(spark: SparkSession, root: str) -> DataFrame:
    return log_ops.latest_windows(alert_log(spark, root))


def trailing_range(spark: SparkSession, root: str) -> DataFrame:
    """Log rows of the 30 minutes up to the newest logged window."""
    return log_ops.trailing(alert_log(spark, root)).select("line_no", "batch_id", "window_start", *MEASURES)


def total_alerts(spark: SparkSession, root: str) -> DataFrame:
    return log_ops.totals(alert_log(spark, root))


def critical_rpm_count(spark: SparkSession, root: str) -> DataFrame:
    return log_ops.critical_rpm_counts(alert_log(spark, root))


def color_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return log_ops.color_breakdown(alert_log(spark, root))


def alert_trend(spark: SparkSession, root: str) -> DataFrame:
    return log_ops.trend(alert_log(spark, root))


def window_deltas(spark: SparkSession, root: str) -> DataFrame:
    return log_ops.deltas(alert_log(spark, root))


def current_kpis(spark: SparkSession, root: str) -> DataFrame:
    return log_ops.current_kpis(alert_log(spark, root))


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    return log_ops.dashboard_kpis(alert_log(spark, root))


def speed_severity(spark: SparkSession, root: str) -> DataFrame:
    return log_ops.severity(log_ops.compact(alert_log(spark, root)))


def red_zone_flags(spark: SparkSession, root: str) -> DataFrame:
    return log_ops.red_zones(log_ops.compact(alert_log(spark, root)))


def recent_feed(spark: SparkSession, root: str) -> DataFrame:
    return log_ops.recent_feed(alert_log(spark, root))


def missing_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Whole minutes strictly between the first and last logged window that no row covers."""
    return log_ops.missing_minutes(alert_log(spark, root))


def consistency_violations(spark: SparkSession, root: str) -> DataFrame:
    return log_ops.consistency_violations(alert_log(spark, root))


# DuckDB statements of the jobs above, used to check them on an independent engine.
_LOG_SQL = """WITH log AS (
  SELECT line_no, batch_id, try_strptime(window_start, '%Y-%m-%d %H:%M:%S') AS window_start, num_of_rows,
         num_of_black, num_of_white, num_of_silver, maximum_speed, maximum_gear, maximum_rpm FROM alert_window_log),
compacted AS (SELECT * FROM log QUALIFY row_number() OVER (PARTITION BY window_start
                                                          ORDER BY batch_id DESC, line_no DESC) = 1),
ordered AS (SELECT *, row_number() OVER (ORDER BY batch_id, window_start, line_no) AS pos FROM log),
recent_range AS (SELECT * FROM log WHERE window_start >= (SELECT max(window_start) FROM log) - INTERVAL 30 MINUTE),
last_two AS (SELECT c.*, coalesce(p.num_of_rows, c.num_of_rows) AS prev_rows,
                    CASE WHEN p.pos IS NULL THEN c.maximum_speed ELSE p.maximum_speed END AS prev_speed,
                    CASE WHEN p.pos IS NULL THEN c.maximum_rpm ELSE p.maximum_rpm END AS prev_rpm
             FROM ordered c LEFT JOIN ordered p ON p.pos = c.pos - 1
             WHERE c.pos = (SELECT max(pos) FROM ordered))
"""
_MEASURES_SQL = "num_of_rows, num_of_black, num_of_white, num_of_silver, maximum_speed, maximum_gear, maximum_rpm"
COMPACTED_WINDOWS_CHECK_SQL = _LOG_SQL + f"SELECT window_start, batch_id, {_MEASURES_SQL} FROM compacted"
CHANGELOG_INGEST_CHECK_SQL = _LOG_SQL + f"SELECT batch_id, window_start, {_MEASURES_SQL} FROM log"
LATEST_WINDOW_CHECK_SQL = _LOG_SQL + f"""SELECT batch_id, window_start, {_MEASURES_SQL} FROM log
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY window_start DESC, line_no DESC) = 1"""
TRAILING_RANGE_CHECK_SQL = _LOG_SQL + f"SELECT line_no, batch_id, window_start, {_MEASURES_SQL} FROM recent_range"
TOTAL_ALERTS_CHECK_SQL = _LOG_SQL + """SELECT CAST(coalesce((SELECT sum(num_of_rows) FROM log), 0) AS BIGINT) AS logged_sum,
       CAST(coalesce((SELECT sum(num_of_rows) FROM compacted), 0) AS BIGINT) AS window_sum"""
CRITICAL_RPM_COUNT_CHECK_SQL = _LOG_SQL + """SELECT (SELECT count(*) FROM log WHERE maximum_rpm > 6500) AS logged_rows,
       (SELECT count(*) FROM compacted WHERE maximum_rpm > 6500) AS windows"""
COLOR_BREAKDOWN_CHECK_SQL = _LOG_SQL + """, latest AS (SELECT * FROM ordered WHERE pos = (SELECT max(pos) FROM ordered)),
tot AS (SELECT *, num_of_black + num_of_white + num_of_silver AS t FROM latest)
SELECT 'Black' AS color, num_of_black AS alerts, num_of_black / nullif(t, 0) AS share FROM tot
UNION ALL SELECT 'White', num_of_white, num_of_white / nullif(t, 0) FROM tot
UNION ALL SELECT 'Silver', num_of_silver, num_of_silver / nullif(t, 0) FROM tot"""
ALERT_TREND_CHECK_SQL = _LOG_SQL + """SELECT window_start, sum(num_of_rows) AS stacked_alerts,
       arg_max(num_of_rows, batch_id * 1000000000 + line_no) AS alerts FROM recent_range GROUP BY 1"""
WINDOW_DELTAS_CHECK_SQL = _LOG_SQL + """SELECT c.line_no, c.batch_id, c.window_start,
       c.num_of_rows - coalesce(p.num_of_rows, c.num_of_rows) AS delta_alerts,
       CAST(c.maximum_speed - CASE WHEN p.pos IS NULL THEN c.maximum_speed ELSE p.maximum_speed END AS INTEGER) AS delta_speed,
       CAST(c.maximum_rpm - CASE WHEN p.pos IS NULL THEN c.maximum_rpm ELSE p.maximum_rpm END AS INTEGER) AS delta_rpm
FROM ordered c LEFT JOIN ordered p ON p.pos = c.pos - 1"""
CURRENT_KPIS_CHECK_SQL = _LOG_SQL + """SELECT window_start, batch_id, num_of_rows AS current_alerts,
       num_of_rows - prev_rows AS alerts_delta,
       CASE WHEN num_of_rows - prev_rows >= 0 THEN '+' ELSE '' END || (num_of_rows - prev_rows)::VARCHAR AS alerts_delta_text,
       maximum_speed AS max_speed, CAST(maximum_speed - prev_speed AS INTEGER) AS speed_delta,
       maximum_rpm AS max_rpm, CAST(maximum_rpm - prev_rpm AS INTEGER) AS rpm_delta FROM last_two"""
DASHBOARD_KPIS_CHECK_SQL = _LOG_SQL + """SELECT window_start, num_of_rows AS current_alerts,
       num_of_rows - prev_rows AS alerts_delta,
       CAST((SELECT sum(num_of_rows) FROM log) AS BIGINT) AS session_total,
       format('{:,}', CAST((SELECT sum(num_of_rows) FROM log) AS BIGINT)) AS session_total_text,
       (SELECT count(*) FROM log WHERE maximum_rpm > 6500) AS critical_rpm_rows,
       maximum_speed AS max_speed, maximum_rpm AS max_rpm,
       CASE WHEN maximum_speed > 160 THEN 'critical' WHEN maximum_speed > 130 THEN 'warning'
            WHEN maximum_speed IS NOT NULL THEN 'normal' END AS speed_band,
       num_of_black AS black, num_of_white AS white, num_of_silver AS silver FROM last_two"""
SPEED_SEVERITY_CHECK_SQL = _LOG_SQL + """SELECT window_start, maximum_speed,
       CASE WHEN maximum_speed > 160 THEN 'critical' WHEN maximum_speed > 130 THEN 'warning'
            WHEN maximum_speed IS NOT NULL THEN 'normal' END AS speed_band FROM compacted"""
RED_ZONE_FLAGS_CHECK_SQL = _LOG_SQL + """SELECT window_start, maximum_speed, maximum_rpm,
       maximum_speed > 130 AS speed_red, maximum_rpm > 6500 AS rpm_red FROM compacted"""
RECENT_FEED_CHECK_SQL = _LOG_SQL + """SELECT window_start AS timestamp, num_of_rows AS total_alerts,
       num_of_black AS black_cars, num_of_white AS white_cars, num_of_silver AS silver_cars,
       maximum_speed AS top_speed, maximum_rpm AS peak_rpm, line_no
FROM recent_range ORDER BY window_start DESC, batch_id DESC, line_no DESC LIMIT 20"""
MISSING_MINUTES_CHECK_SQL = _LOG_SQL + """SELECT m AS missing_minute
FROM (SELECT unnest(generate_series(min(window_start) + INTERVAL 1 MINUTE, max(window_start) - INTERVAL 1 MINUTE,
                                    INTERVAL 1 MINUTE)) AS m FROM log)
WHERE m NOT IN (SELECT window_start FROM log WHERE window_start IS NOT NULL)"""
CONSISTENCY_VIOLATIONS_CHECK_SQL = _LOG_SQL + """SELECT l.line_no, l.batch_id, l.window_start, 'count_decreased' AS rule
FROM log l WHERE EXISTS (SELECT 1 FROM log e WHERE e.window_start = l.window_start AND e.batch_id < l.batch_id
                         AND l.num_of_rows < e.num_of_rows)
UNION ALL
SELECT l.line_no, l.batch_id, l.window_start, 'max_decreased' FROM log l
WHERE EXISTS (SELECT 1 FROM log e WHERE e.window_start = l.window_start AND e.batch_id < l.batch_id
              AND (l.maximum_speed < e.maximum_speed OR l.maximum_gear < e.maximum_gear OR l.maximum_rpm < e.maximum_rpm))
UNION ALL
SELECT line_no, batch_id, window_start, 'colors_exceed' FROM log
WHERE num_of_black + num_of_white + num_of_silver > num_of_rows"""
