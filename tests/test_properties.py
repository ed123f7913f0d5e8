"""Randomised small fleets and readings: both summary plans against a brute-force summary."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadpulse.operators.summary import summarise_readings
from roadpulse.schemas import CAR_COLORS, CAR_MODELS, CARS, READING
from roadpulse.sources.tables import Dimensions

COLORS = [(1, "Black"), (2, "White"), (3, "Silver"), (4, "Matte Black")]
MODELS = [(1, "A", "a1"), (2, "B", "b1")]
CAR_IDS = ["1", "2", "3", "4"]

fleet_rows = st.lists(st.tuples(st.sampled_from(CAR_IDS), st.sampled_from(["d1", "d2"]), st.integers(1, 3),
                                st.integers(1, 5)), min_size=0, max_size=6)
reading_rows = st.lists(st.tuples(
    st.one_of(st.none(), st.sampled_from(CAR_IDS + ["9"])),
    st.one_of(st.none(), st.integers(0, 179)),
    st.one_of(st.none(), st.integers(-1, 260)),
    st.one_of(st.none(), st.integers(0, 9000)),
    st.one_of(st.none(), st.integers(0, 8))), min_size=0, max_size=25)


def brute_force(fleet, readings):
    colors = dict(COLORS)
    out = defaultdict(lambda: [0, 0, 0, 0, None, None, None])
    for car, second, speed, rpm, gear in readings:
        if second is None:
            continue
        expected = None if speed is None else int(speed / 30 + (0.5 if speed >= 0 else -0.5))
        fires = [speed is not None and speed > 200, gear is not None and expected is not None and gear != expected,
                 rpm is not None and rpm > 6000]
        if not any(fires):
            continue
        matches = [colors.get(c) for cid, _, _, c in fleet if cid == car] if car is not None else []
        minute = second // 60
        for color in (matches or [None]):
            row = out[minute]
            row[0] += 1
            for i, name in enumerate(("Black", "White", "Silver")):
                row[1 + i] += color == name
            for i, v in enumerate((speed, gear, rpm)):
                if v is not None:
                    row[4 + i] = v if row[4 + i] is None else max(row[4 + i], v)
    return {m: tuple(r) for m, r in out.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(fleet=fleet_rows, readings=reading_rows)
def test_summary_matches_brute_force(spark, fleet, readings):
    start = dt.datetime(2026, 3, 2, 6, 0, 0)
    rows = [(f"e{i}", car, None if s is None else (start + dt.timedelta(seconds=s)).isoformat(), speed, rpm, gear)
            for i, (car, s, speed, rpm, gear) in enumerate(readings)]
    dims = Dimensions(spark.createDataFrame(fleet, CARS), spark.createDataFrame(COLORS, CAR_COLORS),
                      spark.createDataFrame(MODELS, CAR_MODELS))
    frame = spark.createDataFrame(rows, READING)
    want = brute_force(fleet, readings)
    for broadcast_rows in (500_000, 0):
        got = {r[0].minute: tuple(r[1:]) for r in summarise_readings(frame, dims, broadcast_rows=broadcast_rows).collect()}
        assert got == want
