import datetime as dt
import json

from corpusflow import schema as S
from corpusflow.functions.payload import _details
from corpusflow.operators.documents_json import import_documents

NOW = dt.datetime(2026, 9, 8)
A, B, C, D, E, F = (c * 32 for c in "abcdef")


def test_documents_are_checked_typed_and_completed(spark):
    # Made-up documents; some are broken on purpose.
    cases = [
        ({"id": f" {A.upper()}\n"}, (A, "inserted", "", NOW, None, None)),
        ({"id": A, "text": "again"}, (A, "duplicate", None, None, None, None)),
        ({"id": B, "text": "été \ud800", "created": "2026-03-02T10:00:00+02:00", "embedding": [0.1, 2], "task_id": "t"}, (B, "inserted", "été ?", dt.datetime(2026, 3, 2, 8), [0.1, 2.0], "t")),
        ({"id": C, "text": None, "created": None}, (C, "null_text", None, None, None, None)),
        ({"id": C, "created": None}, (C, "null_created", None, None, None, None)),
        ({"id": C, "created": "yesterday"}, (C, "bad_created", None, None, None, None)),
        ({"id": C, "embedding": [1, None], "text": None}, (C, "bad_embedding", None, None, None, None)),
        ({"id": C, "embedding": [1]}, (C, "bad_embedding", None, None, None, None)),
        ({"id": C, "embedding": "1, 2"}, (C, "bad_embedding", None, None, None, None)),
        ({"id": C, "embedding": None, "Text": None, "score": 1}, (C, "inserted", "", NOW, None, None)),
        ({"id": D, "text": "stored before"}, (D, "duplicate", None, None, None, None)),
        ({"id": "xyz"}, ("xyz", "bad_id", None, None, None, None)),
        ({"text": "no id"}, (None, "bad_id", None, None, None, None)),
        ([1], (None, "bad_id", None, None, None, None)),
    ]
    corpus = spark.createDataFrame([(D, "old", NOW, None, None)], S.CORPUS)
    rows = [(i, json.dumps(document)) for i, (document, _) in enumerate(cases)] + [(100, '{"id": '), (101, None), (102, "")]
    got = import_documents(spark.createDataFrame(rows, "seq long, json string"), corpus, NOW, dim=2).orderBy("seq").collect()
    expected = [want for _, want in cases] + [(None, "bad_id", None, None, None, None)] * 3
    for row, want in zip(got, expected, strict=True):
        values = tuple(row)[1:]
        if values[4]:
            values = (*values[:4], [round(x, 6) for x in values[4]], values[5])
        assert values == want, row


def test_strings_that_utf8_cannot_hold_are_read():
    status, doc_id, repository, track_id, text, meta = _details('{"id": "\\ud800", "repository": ["\\udfff"], "meta": {"track_id": "a\\ud800b", "\\ud83d\\ude00": "\\ud83d"}}')
    assert (status, doc_id, repository, track_id) == ("ok", "�", '["�"]', "a�b")
    assert meta == {"track_id": "a�b", "😀": "�"} and "\\ud800" in text


def test_such_a_payload_stops_no_job(spark):
    from corpusflow.functions.payload import payload_details

    rows = spark.createDataFrame([('{"id": "\\ud800"}',), ('{"id": "x"}',)], "payload string")
    got = rows.select(payload_details("payload").alias("p")).select("p.payload_status", "p.doc_id").collect()
    assert sorted(map(tuple, got)) == [("ok", "x"), ("ok", "�")]
