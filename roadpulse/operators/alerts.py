"""Alert detection and per-rule breakdowns over enriched readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.rules import any_rule, default_rules, expected_gear, fired, prose_rules
from roadpulse.operators.fanout import weigh_by_fleet
from roadpulse.sources.tables import Dimensions

# Columns of the operator console's alert feed, in display order.
ALERT_FEED_COLUMNS = ("event_time", "car_id", "brand_name", "speed", "gear", "expected_gear", "driver_id", "rpm")


def detect_alerts(enriched: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Rows for which any rule is TRUE, unchanged; each row kept once.

    The rules read reading fields only, so on a batch plan the filter is
    evaluated before the fleet join.
    """
    return enriched.filter(any_rule(rules))


def alert_feed(alerts: DataFrame) -> DataFrame:
    """The eight-column feed an operator console shows for each alert."""
    return alerts.select(*ALERT_FEED_COLUMNS)


def with_rule_flags(df: DataFrame, rules: dict[str, Column] | None = None, null_as_false: bool = True) -> DataFrame:
    """Add one BOOLEAN column per rule, named after it."""
    rules = default_rules() if rules is None else rules
    return df.withColumns({name: (fired(rule) if null_as_false else rule) for name, rule in rules.items()})


def rule_results(enriched: DataFrame, rule: Column) -> DataFrame:
    """Each enriched reading with one rule's raw (three-valued) result as ``fires``."""
    return enriched.select("partition", "offset", "speed", "rpm", "gear", "expected_gear", rule.alias("fires"))


def rule_combinations(readings: DataFrame, dims: Dimensions, rules: dict[str, Column] | None = None) -> DataFrame:
    """Alert counts per exact combination of rules that fired (NULL read as FALSE), over enriched rows.

    Alerts are counted per car id and combination first and then weighed by
    the car's fleet rows, so no single alert meets the fleet.
    """
    rules = default_rules() if rules is None else rules
    alerts = with_rule_flags(readings.withColumn("expected_gear", expected_gear("speed")).where(any_rule(rules)), rules)
    per_car = alerts.groupBy("car_id", *rules).agg(F.count(F.lit(1)).alias("alerts"))
    return weigh_by_fleet(per_car, dims, ["alerts"]).groupBy(*rules).agg(F.sum("alerts").alias("alerts"))


def alerts_by_rule(combinations: DataFrame) -> DataFrame:
    """Per rule: alerts where it is TRUE, and that count's share of all alerts, from :func:`rule_combinations`."""
    names = [c for c in combinations.columns if c != "alerts"]

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("alerts"))), F.lit(0)).cast("bigint")

    counts = combinations.agg(total(F.lit(True)).alias("__total"), *[total(F.col(n)).alias(n) for n in names])
    stacked = counts.select("__total", F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(n).alias("alerts")) for n in names])).alias("r"))
    return stacked.select(F.col("r.rule").alias("rule"), F.col("r.alerts").alias("alerts"),
                          F.try_divide(F.col("r.alerts").cast("double"), F.col("__total")).alias("share"))


def enrichment_rule_counts(enriched: DataFrame) -> DataFrame:
    """One row of join and rule counts over enriched readings, in one pass.

    unknown_car counts rows no fleet row matched (driver_id NULL);
    orphan_colour and orphan_model count matched rows whose lookup found no name.
    """
    matched = F.col("driver_id").isNotNull()
    rules = default_rules()
    return enriched.agg(
        F.count(F.lit(1)).alias("enriched"),
        F.count_if(~matched).alias("unknown_car"),
        F.count_if(matched & F.col("color_name").isNull()).alias("orphan_colour"),
        F.count_if(matched & F.col("brand_name").isNull()).alias("orphan_model"),
        *[F.count_if(fired(rule)).alias(name) for name, rule in rules.items()],
        F.count_if(any_rule(rules)).alias("alerts"),
        F.count_if(any_rule(prose_rules())).alias("alerts_two_rules"))
