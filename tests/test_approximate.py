"""Approximate distinct counts and quantiles against exact brute-force values."""

import math

from pyspark.sql import functions as F

from roadpulse.plans import summaries


def _exact_quantile(values, q):
    values = sorted(values)
    return values[max(0, math.ceil(q * len(values)) - 1)]


def _within(estimate, values, q):
    exact = _exact_quantile(values, q)
    if abs(estimate - exact) <= 0.05 * abs(exact):
        return True
    return _exact_quantile(values, max(0.0, q - 0.01)) <= estimate <= _exact_quantile(values, min(1.0, q + 0.01))


def test_distinct_cars_estimate(spark, sf001):
    exact = {r[0]: r[1] for r in summaries.distinct_alert_cars_per_window(spark, sf001).collect()}
    approx = {r[0]: r[1] for r in summaries.distinct_alert_cars_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for window, n in exact.items():
        assert approx[window] == n if n == 1 else abs(approx[window] - n) <= 0.05 * n


def test_lag_quantiles(spark, sf001):
    lags = summaries._lags(spark, sf001).select(F.date_trunc("hour", "event_ts").alias("h"), "lag_s").collect()
    by_hour = {}
    for h, lag in lags:
        by_hour.setdefault(h, []).append(lag)
    got = summaries.lag_quantiles_approx(spark, sf001).collect()
    assert {r["event_hour"] for r in got} == set(by_hour)
    for r in got:
        for q, col in ((0.5, "p50_s"), (0.95, "p95_s"), (0.99, "p99_s")):
            assert _within(r[col], by_hour[r["event_hour"]], q), (r["event_hour"], q)


def test_speed_quantiles(spark, sf001):
    rows = (summaries.common.readings(spark, sf001, keep=())
            .withColumn("ts", summaries.parse_event_time("event_time"))
            .filter("ts IS NOT NULL AND speed IS NOT NULL")
            .select(F.date_trunc("hour", "ts").alias("h"), "speed").collect())
    by_hour = {}
    for h, s in rows:
        by_hour.setdefault(h, []).append(s)
    got = summaries.speed_quantiles_approx(spark, sf001).collect()
    assert {r["event_hour"] for r in got} == set(by_hour)
    for r in got:
        assert _within(r["p50_speed"], by_hour[r["event_hour"]], 0.5)
        assert _within(r["p90_speed"], by_hour[r["event_hour"]], 0.9)
