"""Payload decoding and encoding on small built rows."""


from pyspark.sql import types as T

from roadpulse.functions.codec import decode, encode, is_json_object, payload_text
from roadpulse.schemas import ENRICHED, ENRICHED_FIELDS, READING

SMALL = T.StructType([T.StructField("id", T.StringType()), T.StructField("speed", T.IntegerType()),
                      T.StructField("rpm", T.IntegerType())])

# Made-up payloads: priming text, truncated and non-object JSON, mistyped fields, bad UTF-8.
PAYLOADS = [
    (b"init_topic", "{}", False),
    (b"", None, False),
    (None, None, False),
    (b"{}", "{}", True),
    (b'{"id":"a","speed":6', "{}", False),
    (b'[{"id":"a"}]', "{}", False),
    (b'{"id":"a","speed":"fast","rpm":7000}', '{"id":"a","rpm":7000}', True),
    (b'{"id":"a","speed":12.5,"rpm":1}', '{"id":"a","rpm":1}', True),
    (b'{"id":"a","speed":"60"}', '{"id":"a"}', True),
    (b'{"id":7,"speed":60,"x":1}', '{"id":"7","speed":60}', True),
    (b'{"id":"a","speed":3.0}', '{"id":"a"}', True),
    (b'{"ID":"a","id":"b","id":"c"}', '{"id":"c"}', True),
    (b'{"id":"1\xff\xfe2","speed":1}', '{"id":"1��2","speed":1}', True),
]


def test_decode_and_reencode(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(PAYLOADS)], "i INT, value BINARY")
    out = decode(df, SMALL, keep=("i",))
    rows = {r["i"]: r for r in out.select("i", encode(["id", "speed", "rpm"]).alias("json")).collect()}
    for i, (_, expected, _) in enumerate(PAYLOADS):
        got = rows[i]["json"]
        assert (got if expected is not None else (None if got in (None, "{}") else got)) == expected, PAYLOADS[i]
    assert out.count() == len(PAYLOADS)


def test_object_detection(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(PAYLOADS)], "i INT, value BINARY")
    flags = {r["i"]: r["obj"] for r in df.select("i", is_json_object(payload_text("value")).alias("obj")).collect()}
    assert flags == {i: p[2] for i, p in enumerate(PAYLOADS)}


def test_invalid_utf8_becomes_replacement_characters(spark):
    raw = [b"ok", b"a\xffb", b"\xe2\x82", b"\xe2\x82\xac"]
    df = spark.createDataFrame([(v,) for v in raw], "value BINARY")
    got = [r[0] for r in df.select(payload_text("value")).collect()]
    assert got == [v.decode("utf-8", "replace") for v in raw]


def test_encode_omits_nulls_and_keeps_text_exact(spark):
    row = ("e|1", None, "2026-03-02T06:00:00", 5, None, 1, "d", 'Br"and\\', "Modél", None, 0)
    df = spark.createDataFrame([row], ENRICHED)
    text = df.select(encode(ENRICHED_FIELDS).alias("j")).first()["j"]
    assert text == ('{"event_id":"e|1","event_time":"2026-03-02T06:00:00","speed":5,"gear":1,"driver_id":"d",'
                    '"brand_name":"Br\\"and\\\\","model_name":"Modél","expected_gear":0}')
    back = decode(spark.createDataFrame([(text,)], "value STRING"), ENRICHED).first()
    assert tuple(back) == row


def test_all_null_row_encodes_to_empty_object(spark):
    df = spark.createDataFrame([tuple([None] * len(READING.fields))], READING)
    assert df.select(encode(READING.fieldNames())).first()[0] == "{}"
