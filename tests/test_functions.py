import datetime as dt

from pyspark.sql import functions as F

from corpusflow.functions import ids as I
from corpusflow.functions import payload as P
from corpusflow.functions import times as TM
from corpusflow.functions import vectors as V


def test_iso_parsing(spark):
    cases = {
        "2026-09-05T12:00:00": dt.datetime(2026, 9, 5, 12),
        "2026-09-05 12:00": dt.datetime(2026, 9, 5, 12),
        "2026-09-05T12:00:00Z": dt.datetime(2026, 9, 5, 12),
        "2026-09-05T12:00:00+00:00": dt.datetime(2026, 9, 5, 12),
        "2026-09-05T07:00:00-05:00": dt.datetime(2026, 9, 5, 12),
        "2026-09-05T17:30:00+0530": dt.datetime(2026, 9, 5, 12),
        "2026-09-05T14:00:00+02": dt.datetime(2026, 9, 5, 12),
        "2026-09-05T12:00:00.1234567": dt.datetime(2026, 9, 5, 12, 0, 0, 123456),
        "20260905T120000Z": dt.datetime(2026, 9, 5, 12),
        "20260905T1400+02": dt.datetime(2026, 9, 5, 12),
        "2026-09-05T12:00:00+99:99": None,
        " 2026-09-05T12:00:00": None,
        "2026-09-05T12:00:00\n": None,
        "2026-02-30T12:00:00": None,
        "2026-09-05": None,
        "yesterday": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", TM.parse_iso_utc("s").alias("t")).collect()}
    assert got == cases


def test_iso_text_and_seconds(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1, 0, 0, 0), dt.datetime(2026, 1, 1, 0, 0, 1, 500000))], "a timestamp_ntz, b timestamp_ntz"
    )
    r = df.select(TM.iso_text("a").alias("ia"), TM.iso_text("b").alias("ib"), TM.seconds_between("a", "b").alias("d")).collect()[0]
    assert (r.ia, r.ib, r.d) == ("2026-01-01T00:00:00", "2026-01-01T00:00:01.500000", -1.5)


def test_id_coercion_laws(spark):
    good = "0123456789abcdef" * 2
    df = spark.createDataFrame([(good,), (good.upper(),), ("  " + good + "\t",), (good[:-1],), (good + "0",), ("g" * 32,), (None,)], "raw string")
    got = [r.id for r in df.select(I.coerce_id("raw").alias("id")).collect()]
    assert got == [good, good, good, None, None, None, None]


def test_vector_checks(spark):
    df = spark.createDataFrame([([1.0, 2.0],), ([0.0, 0.0],), ([1.0],), ([1.0, None],), (None,)], "v array<float>")
    got = [tuple(r) for r in df.select(V.well_formed("v", 2), V.searchable("v", 2), V.size_problem("v", 2)).collect()]
    assert got == [(True, True, None), (True, False, None), (False, False, "wrong_size"), (False, False, "null_element"), (False, False, None)]


def test_payload_fields(spark):
    # Made up for the test: payloads with a numeric id, an array, a repeated key and broken JSON.
    cases = {
        '{"id": "a", "meta": {"track_id": "a", "n": 1}, "repository": "r"}': ("ok", "a", {"track_id": "a", "n": "1"}),
        '{"id": 5}': ("ok", None, None),
        '{"id": "a", "id": "b"}': ("ok", "b", None),
        "[1]": ("not_object", None, None),
        '{"id": "x': ("malformed", None, None),
        '{"id": "x"} garbage': ("malformed", None, None),
        '{"id": NaN}': ("malformed", None, None),
        "[" * 100_000: ("malformed", None, None),
        "": ("none", None, None),
        None: ("none", None, None),
    }
    df = spark.createDataFrame([(p,) for p in cases], "p string").select("p", P.payload_details("p").alias("d"))
    assert {r.p: (r.d.payload_status, r.d.doc_id, r.d.meta) for r in df.collect()} == cases


def test_ids_with_line_breaks_and_unicode_spaces(spark):
    from corpusflow.functions.ids import coerce_id, is_stored_id

    good = "0123456789abcdef" * 2
    rows = [good, good + "\n", good + "\u0085", "\u00a0" + good.upper() + "\u2003", good + "0"]
    df = spark.createDataFrame([(r,) for r in rows], "id string")
    got = [(r[0], r[1]) for r in df.select(coerce_id("id"), is_stored_id("id")).collect()]
    assert got == [(good, True), (good, False), (good, False), (good, False), (None, False)]


def test_payload_with_a_constant_that_json_lacks_is_malformed():
    from corpusflow.functions.payload import MALFORMED, OK, _details

    assert _details('{"id": NaN}')[0] == MALFORMED
    assert _details('{"id": "x"}')[0] == OK
