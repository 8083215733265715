import datetime as dt

from corpusflow import schema as S
from corpusflow.functions import payload as P
from corpusflow.operators import envelopes as EV
from corpusflow.operators import tasks as TK

AS_OF = dt.datetime(2026, 9, 5, 12)
PAYLOAD = '{"id": "doc-1", "meta": {"track_id": "doc-1"}, "repository": "raw_inputs"}'


def test_round_trip_through_message_fields(spark):
    tasks = spark.createDataFrame(
        [("task-1", "task-1", None, "producer", "embed_raw_input", PAYLOAD, "pending", AS_OF, None, None, 0, None, None, None, None)], S.TASKS
    )
    fields = EV.encode(tasks).collect()[0]
    assert fields.parent_id == "" and fields.available_at == "" and fields.payload_ref == PAYLOAD
    msgs = spark.createDataFrame([("1700000000000-0",) + tuple(fields)], S.ENVELOPES)
    decoded, quarantine = EV.decode(msgs, AS_OF)
    r = decoded.collect()[0]
    assert (r.task_id, r.root_id, r.parent_id, r.handler) == ("task-1", "task-1", None, "embed_raw_input")
    assert r.payload.id == "doc-1" and r.payload.meta == {"track_id": "doc-1"} and r.payload.repository == "raw_inputs"
    assert r.queue_ref == "1700000000000-0" and r.is_due and quarantine.count() == 0


def test_times_offsets_and_quarantine(spark):
    # Made up for the test: a truncated payload and a time that is not ISO 8601.
    rows = [
        ("1-0", "t", "", "", "p", "h", "", "", "2026-09-05T12:00:00"),
        ("2-0", "t", "", "", "p", "h", "[]", "q", "2026-09-05T13:30:00+02:00"),
        ("3-0", "t", "", "", "p", "h", "{}", "", "2026-09-05T12:00:00.000001"),
        ("4-0", "t", "", "", "p", "h", '{"id": "x', "", ""),
        ("5-0", "t", "", "", "p", "h", "", "", "not a time"),
        ("10-1", "u", "", "", "p", "h", "", "", ""),
        ("9-7", "u", "", "", "p", "h", "", "", ""),
    ]
    env = spark.createDataFrame(rows, S.ENVELOPES)
    decoded, quarantine = EV.decode(env, AS_OF)
    got = {r.message_id: (r.available_at, r.is_due, r.payload, r.queue_ref) for r in decoded.collect()}
    assert got["1-0"][:2] == (AS_OF, True)
    assert got["2-0"] == (dt.datetime(2026, 9, 5, 11, 30), True, None, "q")
    assert got["3-0"][1] is False
    assert {r.message_id: r.reason for r in quarantine.collect()} == {"4-0": "malformed_payload", "5-0": "malformed_time"}
    due = {r.task_id: (r.due, r.held, r.next_available) for r in EV.due_per_task(decoded).collect()}
    assert due["t"] == (2, 1, dt.datetime(2026, 9, 5, 12, 0, 0, 1))
    latest = {r.task_id: (r.messages, r.last_message_id) for r in EV.latest_per_task(env).collect()}
    assert latest["u"] == (2, "10-1")


def test_payload_statuses_and_sorted_json(spark):
    # Made up for the test, including a deliberately broken JSON payload.
    tasks = spark.createDataFrame(
        [
            (i, None, None, "p", "h", p, "pending", AS_OF, None, None, 0, None, None, None, None)
            for i, p in [("a", '{"repository": "r", "meta": {"z": 1, "track_id": "é"}, "id": "d"}'), ("b", None), ("c", ""), ("d", "[1]"), ("e", "{oops")]
        ],
        S.TASKS,
    )
    got = {r.id: r for r in TK.payloads(tasks).collect()}
    assert got["a"].payload_json == '{"id": "d", "meta": {"track_id": "\\u00e9", "z": 1}, "repository": "r"}'
    assert (got["a"].doc_id, got["a"].track_id) == ("d", "é")
    assert [got[k].payload_status for k in "bcde"] == ["none", "none", "not_object", "malformed"]
    assert P.canonical_json({"b": 1, "a": [1, {"d": 2, "c": 3}]}) == '{"a": [1, {"c": 3, "d": 2}], "b": 1}'
