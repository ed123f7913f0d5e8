"""Event-time parsing, expected gear and the alert rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadpulse.functions.display import signed, speed_band, thousands
from roadpulse.functions.rules import any_rule, expected_gear, prose_rules
from roadpulse.functions.times import iso_time, parse_event_time

UTC = dt.timezone.utc

TIMES = [
    ("2026-03-02T06:00:01", dt.datetime(2026, 3, 2, 6, 0, 1)),
    ("2026-03-02 06:00:01.5", dt.datetime(2026, 3, 2, 6, 0, 1, 500000)),
    ("2026-03-02T06:00:01Z", dt.datetime(2026, 3, 2, 6, 0, 1)),
    ("2026-03-02T08:00:01+02:00", dt.datetime(2026, 3, 2, 6, 0, 1)),
    ("2026-03-02T06:00:01.123456+00:00", dt.datetime(2026, 3, 2, 6, 0, 1, 123456)),
    ("2026-03-02T06:00:01.12345699", dt.datetime(2026, 3, 2, 6, 0, 1, 123456)),
    ("2026-03-02T07:00:01.9999999999+01:00", dt.datetime(2026, 3, 2, 6, 0, 1, 999999)),
    ("2026-03-02T06:00:01.", None),
    ("1970-01-01T00:00:00", dt.datetime(1970, 1, 1)),
    ("2026-02-30T00:00:00", None),
    ("2026-03-02T25:00:00", None),
    ("junk", None),
    ("", None),
    ("NaN", None),
    (" 2026-03-02T06:00:01", None),
    (None, None),
]


def test_parse_event_time(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "t STRING")
    out = df.select(F.unix_micros(parse_event_time("t")).alias("us"),
                    iso_time(parse_event_time("t")).alias("iso")).collect()
    for (text, want), row in zip(TIMES, out):
        if want is None:
            assert row["us"] is None, text
        else:
            assert row["us"] == int(want.replace(tzinfo=UTC).timestamp() * 1_000_000), text
            assert row["iso"] == want.strftime("%Y-%m-%dT%H:%M:%S.%f")


@pytest.mark.parametrize("speed,gear", [(0, 0), (14, 0), (15, 1), (44, 1), (45, 2), (75, 3), (135, 5),
                                        (225, 8), (-1, 0), (-15, -1), (None, None)])
def test_expected_gear_rounds_half_away_from_zero(spark, speed, gear):
    df = spark.createDataFrame([(speed,)], "speed INT")
    assert df.select(expected_gear("speed")).first()[0] == gear


# Rule cases: speed, rpm, gear, expected gear, alert under the three rules, alert under the two-rule variant.
RULE_CASES = [
    (90, 3000, 3, 3, False, False),
    (200, 6000, 7, 7, False, True),
    (201, 3000, 7, 7, True, True),
    (90, 6001, 3, 3, True, False),
    (90, 3000, 4, 3, True, True),
    (225, 7000, 7, 8, True, True),
    (14, 900, 1, 0, True, True),
    (15, 900, 1, 1, False, False),
    (120, 3000, 4, 4, False, False),
    (135, 3000, 5, 5, False, True),
    (None, 7000, 3, None, True, False),
    (90, 3000, None, 3, False, False),
    (None, None, None, None, False, False),
]


def test_rules_three_valued(spark):
    df = spark.createDataFrame([c[:4] for c in RULE_CASES], "speed INT, rpm INT, gear INT, expected_gear INT")
    got = df.select(F.coalesce(any_rule(), F.lit(False)), F.coalesce(any_rule(prose_rules()), F.lit(False))).collect()
    assert [tuple(r) for r in got] == [(c[4], c[5]) for c in RULE_CASES]


def test_display_formats(spark):
    df = spark.createDataFrame([(12, 464114, 161), (0, 0, 160), (-3, 1000, 130), (None, None, None)],
                               "d BIGINT, n BIGINT, s INT")
    got = [tuple(r) for r in df.select(signed("d"), thousands("n"), speed_band("s")).collect()]
    assert got == [("+12", "464,114", "critical"), ("+0", "0", "warning"), ("-3", "1,000", "normal"),
                   (None, None, None)]
