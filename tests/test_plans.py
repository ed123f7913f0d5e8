"""Physical plans: broadcast lookups, pushed-down scans, no Python evaluation."""

import contextlib
import io

from roadpulse.plans import common, readings, summaries


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_alert_summary_plan(spark, sf001):
    plan = _plan(summaries.alert_summary(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(readings.decoded_readings(spark, sf001))
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint>" in plan
    lags = _plan(summaries.arrival_lag_by_hour(spark, sf001))
    assert "ReadSchema: struct<value:binary,timestamp:timestamp>" in lags


def test_json_parsed_once_per_payload(spark, sf001):
    plan = _plan(summaries.alert_summary(spark, sf001))
    assert plan.count("from_json(") == 1


def test_enrichment_has_no_python(spark, sf001):
    plan = _plan(common.enriched(spark, sf001))
    assert "Python" not in plan


def test_records_are_matched_in_compiled_code(spark, sf001):
    # A generator with such an expression in it would interpret the whole of it for each message.
    plan = _plan(readings.decoded_readings(spark, sf001))
    generator = plan[plan.rindex(") Generate"):].split("\n\n")[0]
    assert "regexp_replace(" not in generator and "from_json(" not in generator
    assert plan.count("regexp_replace(") == 1
