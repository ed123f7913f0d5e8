"""Random payloads decoded by Spark and by a plain Python statement of the decoding rules.

A JSON number in a STRING field decodes to its text (compared by value for
fractions); an array there decodes to its compact JSON text, as Spark's
parser keeps it.
"""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadpulse.functions.codec import decode
from roadpulse.schemas import READING

STRING_FIELDS = ("event_id", "car_id", "event_time")
INT_FIELDS = ("speed", "rpm", "gear")


def expected(payload):
    if payload is None:
        return (None,) * 6
    text = payload.decode("utf-8", "replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return (None,) * 6
    if not isinstance(obj, dict):
        return (None,) * 6
    out = []
    for name in STRING_FIELDS:
        v = obj.get(name)
        if isinstance(v, bool) or v is None:
            out.append(None if v is None else json.dumps(v))
        elif isinstance(v, (str, int)):
            out.append(v if isinstance(v, str) else str(v))
        elif isinstance(v, float):
            out.append(("number", v))
        else:
            out.append(json.dumps(v, separators=(",", ":")))
    for name in INT_FIELDS:
        v = obj.get(name)
        ok = isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31
        out.append(v if ok else None)
    return tuple(out)


values = st.one_of(st.none(), st.text(max_size=8), st.integers(-2**40, 2**40), st.integers(-50, 300),
                   st.floats(allow_nan=False, allow_infinity=False, width=32), st.lists(st.integers(), max_size=2))
objects = st.dictionaries(st.sampled_from(STRING_FIELDS + INT_FIELDS + ("firmware", "Speed")), values, max_size=7)
payloads = st.one_of(
    st.none(),
    objects.map(lambda o: json.dumps(o, ensure_ascii=False).encode()),
    objects.map(lambda o: json.dumps(o)[:-1].encode()),
    objects.map(lambda o: json.dumps([o]).encode()),
    st.binary(max_size=12),
    st.tuples(objects, st.binary(min_size=1, max_size=3)).map(
        lambda t: json.dumps({**t[0], "event_id": "x"}).encode().replace(b'"x"', b'"' + t[1].replace(b'"', b"") + b'"')),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(payloads, min_size=1, max_size=30))
def test_decode_matches_the_rules(spark, batch):
    # Made-up payloads, including truncated text, arrays and bytes that are not UTF-8.
    df = spark.createDataFrame([(i, p) for i, p in enumerate(batch)], "i INT, value BINARY")
    got = {r["i"]: tuple(r)[1:] for r in decode(df, READING, keep=("i",)).collect()}
    for i, payload in enumerate(batch):
        want = expected(payload)
        for g, w in zip(got[i], want):
            if isinstance(w, tuple):
                assert g is not None and float(g) == w[1], payload
            else:
                assert g == w, payload
