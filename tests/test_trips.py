"""Trips on rows made up for the test, with results written by hand."""

from roadpulse.operators.trips import trips


def test_trips_join_over_hours_and_end_at_long_pauses(spark):
    day = "2026-03-02T"
    rows = [("a", f"{day}10:58:00", 60), ("a", f"{day}11:02:00", 120), ("a", f"{day}11:07:00", 0), ("a", f"{day}11:12:00.000001", 30),
            ("a", f"{day}11:02:00", 100), ("a", f"{day}11:02:00", 120),  # slower and repeated readings of the same moment
            ("a", f"{day}11:04:00", -1), ("a", f"{day}11:04:00", None), ("a", None, 90), (None, f"{day}11:00:00", 90), ("a", "soon", 90),
            ("b", "2026-03-02T23:59:00", 60), ("b", "2026-03-03T00:01:00+00:00", 60), ("A", f"{day}11:00:00", 2147483647), ("A", f"{day}11:05:00", 2147483647)]
    found = trips(spark.createDataFrame(rows, "car_id STRING, event_time STRING, speed INT")).collect()
    got = sorted((r.car_id, r.started.strftime("%d %H:%M"), r.ended.strftime("%d %H:%M"), round(r.distance_km, 9), r.maximum_speed) for r in found)
    assert got == [("A", "02 11:00", "02 11:05", round(2147483647 / 12, 9), 2147483647), ("a", "02 10:58", "02 11:07", 11.0, 120),
                   ("a", "02 11:12", "02 11:12", 0.0, 30), ("b", "02 23:59", "03 00:01", 2.0, 60)]


def test_no_readings(spark):
    assert trips(spark.createDataFrame([], "car_id STRING, event_time STRING, speed INT")).count() == 0
