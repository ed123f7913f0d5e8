"""What counts as a JSON object, scans that need spreading, and restarts on a changed fleet. All payloads are made up for the test."""

import pytest
from pyspark.sql import functions as F

from roadpulse.functions.codec import _parsed_fields, _plain_fields, decode, decode_fields, is_json_object
from roadpulse.functions.times import parse_event_time
from roadpulse.operators.sizing import spread
from roadpulse.schemas import CAR_COLORS, CAR_MODELS, CARS, ENRICHED, READING, TOPIC_MESSAGE
from roadpulse.sources.dimensions import read_written_dimensions, write_dimensions
from roadpulse.sources.tables import Dimensions
from roadpulse.sources.topics import kafka_source_options, read_published
from roadpulse.streaming.stages import StageIO, Trigger, start_enrichment

NOT_JSON = ["{'speed': 90}", '{"speed": 90} tail', '{"speed": 90} {"speed": 91}', '{"speed": 90},{"speed": 91}', '{"speed": NaN, "gear": 3}',
            '{"car_id": "a\tb"}', "[1]", '[{"speed": 90}]', '{"speed": 90}] tail', '{"speed": 90}]', '{"speed": 90}, 1] tail', '{"speed": 007}', "7", "", " ", "null", "init_topic", '{"speed": 9', None]


def test_only_whole_json_objects_decode(spark):
    rows = spark.createDataFrame([(t,) for t in NOT_JSON], "value string")
    assert {tuple(r) for r in decode(rows, READING).collect()} == {(None,) * len(READING)}
    assert not any(r[0] for r in rows.select(is_json_object("value")).collect())


def test_a_mistyped_field_nulls_only_itself(spark):
    rows = spark.createDataFrame([('{"speed": "fast", "gear": 3, "car_id": 7}',), (' {"speed": 90, "more": [1]}\n',), ("{}",)], "value string")
    found = [(r.speed, r.gear, r.car_id) for r in decode(rows, READING).collect()]
    assert found == [(None, 3, "7"), (90, None, None), (None, None, None)]
    assert all(r[0] for r in rows.select(is_json_object("value")).collect())


def test_text_fields_keep_values_as_written_and_repeated_names_the_last_one(spark):
    expected = {'{"speed": 90, "speed": "x"}': (None, None), '{"speed": "x", "speed": 90}': (None, 90), '{"speed": 90, "speed": null}': (None, None),
                '{"speed": 90, "speed": 3.0}': (None, None), '{"speed": 9999999999}': (None, None), '{"Speed": 1, "speed": 2}': (None, 2),
                '{"car_id": 1.50}': ("1.50", None), '{"car_id": 1e5}': ("1e5", None), '{"car_id": 1234567}': ("1234567", None),
                '{"car_id": "1.50"}': ("1.50", None), '{"car_id": true}': ("true", None), '{"car_id": {"b":1,"a":[2]}}': ('{"b":1,"a":[2]}', None),
                '{"car_id": "a", "car_id": 12345678901234567890}': ("12345678901234567890", None), '{"car_id": "a", "car_id": null}': (None, None)}
    rows = decode(spark.createDataFrame([(t, t) for t in expected], "t string, value string"), READING, keep=("t",))
    assert {r.t: (r.car_id, r.speed) for r in rows.collect()} == expected


def test_a_time_ends_with_its_text(spark):
    row = spark.createDataFrame([("2026-03-02T06:00:00",), ("2026-03-02T06:00:00\n",)], "t string").select(parse_event_time("t"))
    assert [r[0] is None for r in row.collect()] == [False, True]


def test_only_idle_scans_are_spread(spark, tmp_path):
    spark.range(20_000).coalesce(1).write.parquet(f"{tmp_path}/one")
    spark.range(20_000).repartition(8).write.parquet(f"{tmp_path}/many")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        one, many = (spark.read.parquet(f"{tmp_path}/{n}") for n in ("one", "many"))
        assert one.rdd.getNumPartitions() > 4
        held = spread(one, 4).groupBy(F.spark_partition_id()).count().collect()
        assert len(held) == 4
        assert spread(many, 4) is many
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lost_records_are_not_skipped():
    assert "failOnDataLoss" not in kafka_source_options("broker:9092", "readings")


@pytest.mark.parametrize("drivers", [("111111111", "222222222")])
def test_a_restart_reads_the_current_fleet(spark, tmp_path, drivers):
    def land(driver):
        cars = spark.createDataFrame([("1000001", driver, 1, 1)], CARS)
        write_dimensions(Dimensions(cars, spark.createDataFrame([(1, "Black")], CAR_COLORS), spark.createDataFrame([(1, "A", "B")], CAR_MODELS)), f"{tmp_path}/fleet")

    def send(offset):
        row = (None, b'{"car_id": "1000001", "speed": 90}', "t", 0, offset, None, 0)
        spark.createDataFrame([row], TOPIC_MESSAGE).write.mode("append").parquet(f"{tmp_path}/topic")

    for offset, driver in enumerate(drivers):
        land(driver)
        send(offset)
        io = StageIO(f"{tmp_path}/topic", f"{tmp_path}/enriched", f"{tmp_path}/checkpoint")
        start_enrichment(spark, io, read_written_dimensions(spark, f"{tmp_path}/fleet"), Trigger(available_now=True)).awaitTermination(120)
    found = decode(read_published(spark, f"{tmp_path}/enriched"), ENRICHED, keep=("offset",)).orderBy("offset").collect()
    assert [(r.offset, r.driver_id) for r in found] == list(enumerate(drivers))


# Made-up records, each with whether it can be read without a parser.
RECORDS = [('{"event_id": "a|b", "car_id": "7", "event_time": "", "speed": -90, "rpm": 0, "gear": 3}', True), ('{"car_id":"7","speed":90}', True), ("{}", True),
           ('{"car_id": 7, "speed": "fast", "rpm": null, "gear": 1.5, "more": true}', True), ('{"car_id": null, "speed": 9.0}', True),
           ('{"car_id": "é\U0001f697", "speed": 1}', True), ('{"car_id": "$1", "more": "speed"}', True),
           ('{"speed": 90, "car_id": "7"}', False), ('{"speed": 90, "speed": "fast"}', False), ('{"car_id": "a\\"b"}', False), ('{"car_id": 7.50}', False),
           ('{"speed": 12345678901}', False), ('{"speed": 90,}', False), ('{"car_id": "7" "speed": 9}', False), ('{"car_id": "a\tb"}', False),
           ('{"speed": 007}', False), ('{"speed": 9}\n', False), ("\x1f" * 6, False), ('{"more": {"speed": 9}}', False), (None, False)]


def test_plain_records_need_no_parser_and_read_the_same(spark):
    rows = spark.createDataFrame(RECORDS, "value string, plain boolean")
    value = F.col("value")
    for found in rows.select("*", _plain_fields(value, READING).alias("matched"), _parsed_fields(value, READING).alias("parsed"),
                             decode_fields(value, READING).alias("decoded")).collect():
        assert (found.matched is not None) == found.plain, found.value
        assert found.decoded == found.parsed and (not found.plain or found.matched == found.parsed), found.value
