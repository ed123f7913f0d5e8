"""Changelog transforms: compaction, log order, trailing ranges and dashboard figures.

An update-mode changelog holds one row per window per micro-batch that
touched it, with the window's running totals after that batch. The newest
row of a window is its true figure; summing all rows overcounts. Log order is
(batch_id, window_start, line_no); a log without line numbers, such as the
counter's own, has one row per batch and window and needs none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.display import RPM_RED_ZONE, SPEED_RED_ZONE, red_zone, signed, speed_band, thousands
from roadpulse.functions.times import parse_log_time
from roadpulse.operators.ordering import GROUP_FANOUT, with_previous
from roadpulse.schemas import MEASURES

TRAILING_SPAN = "30 minutes"
CRITICAL_RPM = 6500
RECENT_ROWS = 20
LOG_ORDER = ("batch_id", "window_start", "line_no")


def parse_log(log: DataFrame) -> DataFrame:
    """A landed changelog with window_start text ('yyyy-MM-dd HH:mm:ss', UTC) as a timestamp."""
    return log.withColumn("window_start", parse_log_time("window_start"))


def _order_cols(log: DataFrame, names=LOG_ORDER) -> list[str]:
    return [c for c in names if c in log.columns]


def compact(log: DataFrame) -> DataFrame:
    """The newest row of each window (greatest batch_id, then greatest line_no).

    ``max_by`` is aggregated partially on the map side, so a window updated
    by many batches is reduced before the shuffle.
    """
    rank = F.struct(*[F.col(c) for c in _order_cols(log, ("batch_id", "line_no"))])
    keep = [c for c in log.columns if c != "window_start"]
    newest = log.groupBy("window_start").agg(F.max_by(F.struct(*keep), rank).alias("__row"))
    return newest.select("window_start", *[F.col(f"__row.{c}").alias(c) for c in keep])


def missed_alerts(summary: DataFrame, newest: DataFrame) -> DataFrame:
    """Rows of ``summary`` that count more alerts than the window's row in ``newest``, with the difference as missed_alerts."""
    known = newest.select("window_start", F.col("num_of_rows").alias("__known"))
    missed = F.col("num_of_rows") - F.coalesce(F.col("__known"), F.lit(0))
    return (summary.join(known, "window_start", "left").withColumn("missed_alerts", missed.cast("long"))
            .where("missed_alerts > 0").drop("__known"))


def added_alerts(log: DataFrame) -> DataFrame:
    """Per micro-batch, the windows it changed and the alerts it added to them."""
    before = F.lag("num_of_rows", 1, 0).over(Window.partitionBy("window_start").orderBy("batch_id"))
    return (log.select("batch_id", (F.col("num_of_rows") - before).alias("more")).groupBy("batch_id")
            .agg(F.sum("more").alias("added"), F.count(F.lit(1)).alias("changed_windows")))


def latest_windows(log: DataFrame) -> DataFrame:
    """Per micro-batch, its row with the newest window (ties to the greater line_no)."""
    rank = F.struct(*[F.col(c) for c in _order_cols(log, ("window_start", "line_no"))])
    keep = ["window_start", *MEASURES]
    newest = log.groupBy("batch_id").agg(F.max_by(F.struct(*keep), rank).alias("__row"))
    return newest.select("batch_id", *[F.col(f"__row.{c}").alias(c) for c in keep])


def trailing(log: DataFrame, span: str = TRAILING_SPAN) -> DataFrame:
    """Rows whose window starts at most ``span`` before the newest window in the log (inclusive).

    The anchor is a scalar subquery, evaluated once and inlined into the filter.
    """
    newest = log.agg(F.max("window_start")).scalar()
    return log.filter(F.col("window_start") >= newest - F.expr(f"INTERVAL {span}"))


def _last_rows(log: DataFrame, n: int) -> DataFrame:
    """The last ``n`` rows in log order, newest first, numbered from 1 (a distributed top-k)."""
    desc = [F.desc(c) for c in _order_cols(log)]
    top = log.orderBy(*desc).limit(n)
    return top.withColumn("__pos", F.row_number().over(Window.orderBy(*desc)))


def current_and_previous(log: DataFrame, values: list[str]) -> DataFrame:
    """One row: ``current`` (last row in log order) and ``previous`` (the one before, or itself).

    No row for an empty log.
    """
    row = F.struct(*[F.col(c) for c in values])
    pair = _last_rows(log, 2).agg(F.max_by(row, -F.col("__pos")).alias("current"),
                                  F.max_by(row, F.col("__pos")).alias("previous"))
    return pair.filter(F.col("current").isNotNull())


def logged_total(log: DataFrame) -> Column:
    """Sum of num_of_rows over every log row, as a scalar subquery (0 for an empty log)."""
    return F.coalesce(log.agg(F.sum("num_of_rows")).scalar(), F.lit(0)).cast("bigint")


def critical_rows(log: DataFrame, limit: int = CRITICAL_RPM) -> Column:
    """Rows with maximum_rpm above ``limit``, as a scalar subquery."""
    return F.coalesce(log.agg(F.count_if(F.col("maximum_rpm") > limit)).scalar(), F.lit(0)).cast("bigint")


def totals(log: DataFrame) -> DataFrame:
    """logged_sum over all rows (the dashboard's overcounting figure) and window_sum over compacted windows."""
    return (log.agg(F.coalesce(F.sum("num_of_rows"), F.lit(0)).cast("bigint").alias("logged_sum"))
            .select("logged_sum", logged_total(compact(log)).alias("window_sum")))


def critical_rpm_counts(log: DataFrame, limit: int = CRITICAL_RPM) -> DataFrame:
    """Log rows and compacted windows whose peak rpm exceeds ``limit``."""
    return (log.agg(F.count_if(F.col("maximum_rpm") > limit).alias("logged_rows"))
            .select("logged_rows", critical_rows(compact(log), limit).alias("windows")))


def color_breakdown(log: DataFrame, colors: tuple[str, ...] = ("Black", "White", "Silver")) -> DataFrame:
    """The latest row's tracked colour counts and their shares of those colours."""
    columns = [f"num_of_{c.lower()}" for c in colors]
    latest = current_and_previous(log, columns).select("current.*")
    total = sum((F.col(c) for c in columns), F.lit(0))
    stacked = latest.select(total.alias("__total"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("color"), F.col(c).alias("alerts")) for name, c in zip(colors, columns)])).alias("r"))
    return stacked.select("r.color", "r.alerts",
                          F.try_divide(F.col("r.alerts").cast("double"), F.nullif(F.col("__total"), F.lit(0)))
                          .alias("share"))


def trend(log: DataFrame, span: str = TRAILING_SPAN) -> DataFrame:
    """Per window of the trailing range: the stacked sum a chart draws, and the window's true count."""
    rank = F.struct(*[F.col(c) for c in _order_cols(log, ("batch_id", "line_no"))])
    return trailing(log, span).groupBy("window_start").agg(
        F.sum("num_of_rows").alias("stacked_alerts"), F.max_by("num_of_rows", rank).alias("alerts"))


def deltas(log: DataFrame) -> DataFrame:
    """Per row: change of alert count, peak speed and peak rpm from the previous row in log order.

    The first row is its own predecessor. Rows are ordered within groups of
    one micro-batch and one hour of windows, so a replay batch that touched
    many windows is spread over many tasks; groups link to their
    predecessors through per-batch, then per-4096-batch summaries.
    """
    values = ["num_of_rows", "maximum_speed", "maximum_rpm"]
    hour = F.floor(F.unix_seconds("window_start") / F.lit(3600))
    keyed = log.withColumn("__group", F.struct(F.col("batch_id").alias("batch"), hour.alias("hour")))
    linked = with_previous(keyed, _order_cols(log), values, out="__prev", group="__group",
                           levels=[lambda g: g.getField("batch"), lambda b: F.floor(b / F.lit(GROUP_FANOUT))])
    prev = F.coalesce(F.col("__prev"), F.struct(*[F.col(v) for v in values]))
    return linked.withColumn("__prev", prev).select(
        *_order_cols(log, ("line_no", "batch_id", "window_start")),
        (F.col("num_of_rows") - F.col("__prev.num_of_rows")).alias("delta_alerts"),
        (F.col("maximum_speed") - F.col("__prev.maximum_speed")).cast("int").alias("delta_speed"),
        (F.col("maximum_rpm") - F.col("__prev.maximum_rpm")).cast("int").alias("delta_rpm"))


def current_kpis(log: DataFrame) -> DataFrame:
    """The latest row's alert count, peak speed and rpm with changes from the row before."""
    values = ["window_start", "batch_id", "num_of_rows", "maximum_speed", "maximum_rpm"]
    pair = current_and_previous(log, values)
    cur, prev = (lambda c: F.col(f"current.{c}")), (lambda c: F.col(f"previous.{c}"))
    alerts_delta = cur("num_of_rows") - prev("num_of_rows")
    return pair.select(
        cur("window_start").alias("window_start"), cur("batch_id").alias("batch_id"),
        cur("num_of_rows").alias("current_alerts"), alerts_delta.alias("alerts_delta"),
        signed(alerts_delta).alias("alerts_delta_text"),
        cur("maximum_speed").alias("max_speed"),
        (cur("maximum_speed") - prev("maximum_speed")).cast("int").alias("speed_delta"),
        cur("maximum_rpm").alias("max_rpm"),
        (cur("maximum_rpm") - prev("maximum_rpm")).cast("int").alias("rpm_delta"))


def dashboard_kpis(log: DataFrame) -> DataFrame:
    """The dashboard's headline refresh, computed over raw log rows as the dashboard does."""
    values = ["window_start", "num_of_rows", "maximum_speed", "maximum_rpm", "num_of_black", "num_of_white",
              "num_of_silver"]
    pair = current_and_previous(log, values)
    cur, prev = (lambda c: F.col(f"current.{c}")), (lambda c: F.col(f"previous.{c}"))
    total = logged_total(log)
    return pair.select(
        cur("window_start").alias("window_start"), cur("num_of_rows").alias("current_alerts"),
        (cur("num_of_rows") - prev("num_of_rows")).alias("alerts_delta"),
        total.alias("session_total"), thousands(total).alias("session_total_text"),
        critical_rows(log).alias("critical_rpm_rows"),
        cur("maximum_speed").alias("max_speed"), cur("maximum_rpm").alias("max_rpm"),
        speed_band(cur("maximum_speed")).alias("speed_band"),
        cur("num_of_black").alias("black"), cur("num_of_white").alias("white"),
        cur("num_of_silver").alias("silver"))


def severity(compacted: DataFrame) -> DataFrame:
    return compacted.select("window_start", "maximum_speed", speed_band("maximum_speed").alias("speed_band"))


def red_zones(compacted: DataFrame) -> DataFrame:
    return compacted.select("window_start", "maximum_speed", "maximum_rpm",
                            red_zone("maximum_speed", SPEED_RED_ZONE).alias("speed_red"),
                            red_zone("maximum_rpm", RPM_RED_ZONE).alias("rpm_red"))


def recent_feed(log: DataFrame, n: int = RECENT_ROWS, span: str = TRAILING_SPAN) -> DataFrame:
    """The ``n`` newest rows of the trailing range, relabelled for the live table."""
    order = [F.desc(c) for c in _order_cols(log, ("window_start", "batch_id", "line_no"))]
    return trailing(log, span).orderBy(*order).limit(n).select(
        F.col("window_start").alias("timestamp"), F.col("num_of_rows").alias("total_alerts"),
        F.col("num_of_black").alias("black_cars"), F.col("num_of_white").alias("white_cars"),
        F.col("num_of_silver").alias("silver_cars"), F.col("maximum_speed").alias("top_speed"),
        F.col("maximum_rpm").alias("peak_rpm"), *_order_cols(log, ("line_no",)))


def consistency_violations(log: DataFrame) -> DataFrame:
    """One row per (log row, broken law): count_decreased, max_decreased, colors_exceed.

    Earlier rows of a window are those with a smaller batch_id; a range frame
    on batch_id excludes rows of the same batch. A window's rows are bounded
    by how long it stays open, so each window partition stays small.
    """
    earlier = Window.partitionBy("window_start").orderBy("batch_id").rangeBetween(Window.unboundedPreceding, -1)
    checked = log.withColumns({f"__prior_{m}": F.max(m).over(earlier) for m in
                               ("num_of_rows", "maximum_speed", "maximum_gear", "maximum_rpm")})
    count_fell = F.col("num_of_rows") < F.col("__prior_num_of_rows")
    max_fell = (F.col("maximum_speed") < F.col("__prior_maximum_speed")) | \
               (F.col("maximum_gear") < F.col("__prior_maximum_gear")) | \
               (F.col("maximum_rpm") < F.col("__prior_maximum_rpm"))
    exceed = (F.col("num_of_black") + F.col("num_of_white") + F.col("num_of_silver")) > F.col("num_of_rows")
    rules = F.filter(F.array(F.when(F.coalesce(count_fell, F.lit(False)), F.lit("count_decreased")),
                             F.when(F.coalesce(max_fell, F.lit(False)), F.lit("max_decreased")),
                             F.when(F.coalesce(exceed, F.lit(False)), F.lit("colors_exceed"))),
                     lambda r: r.isNotNull())
    return checked.select(*_order_cols(log, ("line_no", "batch_id", "window_start")), F.explode(rules).alias("rule"))


def missing_minutes(log: DataFrame) -> DataFrame:
    """Whole minutes strictly between the first and last logged window with no log row.

    Only the two bounds come to the driver; the minutes between them are a
    distributed range, anti-joined with the logged windows.
    """
    spark = log.sparkSession
    bounds = log.agg(F.min(F.unix_seconds("window_start")).alias("first"),
                     F.max(F.unix_seconds("window_start")).alias("last")).first()
    if bounds is None or bounds["first"] is None:
        return spark.createDataFrame([], "missing_minute TIMESTAMP")
    start = (bounds["first"] // 60 + 1) * 60
    minutes = spark.range(start, bounds["last"], 60).select(F.timestamp_seconds("id").alias("missing_minute"))
    logged = log.select(F.col("window_start").alias("missing_minute")).distinct()
    return minutes.join(logged, "missing_minute", "left_anti")
