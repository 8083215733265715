import datetime as dt

import pytest
from pyspark.sql import functions as F

from corpusflow import schema as S
from corpusflow.operators import corpus as C
from corpusflow.operators import query as Q

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def corpus_df(spark, rows):
    return spark.createDataFrame(rows, S.CORPUS)


def patches_df(spark, rows):
    return spark.createDataFrame(rows, S.CORPUS_PATCHES)


def vec(x, n=64):
    return [float(x)] * n


def test_late_vector_patch_keeps_task_id(spark):
    corpus = corpus_df(spark, [("01", "hello", T0, None, "task-1")])
    patches = patches_df(spark, [(1, "01", ["embedding"], None, None, [0.1, 0.2, 0.3], None)])
    out, rejects = C.apply_patches(corpus, patches, dim=3)
    row = out.collect()[0]
    assert row.task_id == "task-1" and [round(x, 6) for x in row.embedding] == [0.1, 0.2, 0.3]
    assert rejects.count() == 0


def test_patch_rules(spark):
    a, b = "a" * 32, "b" * 32
    corpus = corpus_df(spark, [(a, "old a", T0, vec(1), "t-a"), (b, "old b", T0, None, "t-b")])
    patches = patches_df(
        spark,
        [
            (1, " " + a.upper() + " ", ["embedding", "embedding"], "ignored", None, None, None),  # explicit null clears
            (2, b, ["text", "score", "Embedding"], "new b", None, vec(9), None),  # only text counts
            (3, b, ["text"], "newer b", None, None, None),  # later seq wins
            (4, b, ["task_id"], None, None, None, None),  # clears task id
            (5, "c" * 32, ["text"], "x", None, None, None),  # unknown id
            (6, a, ["text"], None, None, None, None),  # null text rejected
            (7, a, ["embedding"], None, None, vec(1, 32), None),  # wrong size rejected
            (8, a, [], None, None, None, None),  # empty list: no change
        ],
    )
    out, rejects = C.apply_patches(corpus, patches)
    rows = {r.id: r for r in out.collect()}
    assert rows[a].embedding is None and rows[a].text == "old a" and rows[a].task_id == "t-a"
    assert rows[b].text == "newer b" and rows[b].embedding is None and rows[b].task_id is None
    reasons = {r.seq: r.reason for r in rejects.collect()}
    assert reasons == {5: "not_found", 6: "null_text", 7: "bad_embedding"}


def test_insert_first_seq_wins_and_stored_ids_are_duplicates(spark):
    corpus = corpus_df(spark, [("s1", "stored", T0, None, None)])
    batch = spark.createDataFrame(
        [(5, "n1", "late copy", T0, None, None), (3, "n1", "first copy", T0, None, None), (4, "s1", "x", T0, None, None), (6, None, None, T0, None, None)],
        "seq long, id string, text string, created timestamp_ntz, embedding array<float>, task_id string",
    )
    outcomes, inserted = C.insert(corpus, batch)
    got = {r.seq: r.outcome for r in outcomes.collect()}
    assert got == {3: "inserted", 5: "duplicate", 4: "duplicate", 6: "null_text"}
    assert [(r.id, r.text) for r in inserted.collect()] == [("n1", "first copy")]


def test_lookup_and_delete_report_misses(spark):
    corpus = corpus_df(spark, [("x", "t", T0, None, None), ("y", "u", T0, None, None)])
    keys = spark.createDataFrame([("x",), ("x",), ("z",)], "id string")
    found = {r.id: r.found for r in C.lookup(corpus, keys).collect()}
    assert found == {"x": True, "z": False}
    remaining, report = C.delete(corpus, keys)
    assert [r.id for r in remaining.collect()] == ["y"]
    assert {r.id: r.deleted for r in report.collect()} == {"x": True, "z": False}
    again, report2 = C.delete(remaining, keys)
    assert again.count() == 1 and not any(r.deleted for r in report2.collect())


def test_conform_adds_columns_and_rejects_bad_vectors(spark):
    old = spark.createDataFrame(
        [("a", "t", T0, vec(1)), ("b", "t", T0, vec(1, 48)), ("c", "t", T0, [1.0] * 63 + [None]), ("d", "t", T0, None)],
        "id string, text string, created timestamp_ntz, embedding array<float>",
    )
    conformed, rejects = C.conform(old)
    assert conformed.schema == S.CORPUS
    assert sorted(r.id for r in conformed.collect()) == ["a", "d"]
    assert {r.id: r.reason for r in rejects.collect()} == {"b": "bad_size", "c": "null_element"}


def test_check_rows_first_failure(spark):
    good = "a" * 32
    df = spark.createDataFrame(
        [
            (good, "t", T0, vec(0), None),
            ("B" * 32, "t", T0, None, None),
            ("d" * 32, "t", T0, None, None),
            ("d" * 32, None, T0, None, None),
            ("e" * 32, None, T0, None, None),
            ("f" * 32, "t", T0, vec(1, 3), None),
        ],
        S.CORPUS,
    )
    got = sorted((r.id, r.reason) for r in C.check_rows(df).collect())
    assert got == sorted(
        [(good, None), ("B" * 32, "bad_id"), ("d" * 32, "duplicate_id"), ("d" * 32, "duplicate_id"), ("e" * 32, "null_text"), ("f" * 32, "bad_size")]
    )


def test_export_json_round_trips(spark):
    import json

    df = corpus_df(
        spark,
        [("ab", "t\n\"q\"", dt.datetime(2026, 1, 2, 3, 4, 5, 120), [0.1, None, float("nan")], None), ("cd", "x", T0, None, "k")],
    )
    rows = {r.id: r for r in C.export_json(df).collect()}
    assert rows["ab"].created_iso == "2026-01-02T03:04:05.000120" and rows["cd"].created_iso == "2026-03-02T10:00:00"
    doc = json.loads(rows["ab"].json, parse_constant=lambda c: pytest.fail(f"not valid JSON: {c}"))
    assert doc["text"] == "t\n\"q\"" and doc["embedding"][1] is None and doc["embedding"][2] is None and doc["task_id"] is None
    assert abs(doc["embedding"][0] - 0.1) < 1e-7


def test_predicates_follow_three_valued_logic(spark):
    df = spark.createDataFrame([("1", "a"), ("2", None), ("3", "b")], "id string, w string")
    assert df.where(Q.is_in("w", [])).count() == 0
    assert df.where(Q.negate(Q.is_in("w", []))).count() == 3
    assert sorted(r.id for r in df.where(Q.ne("w", "a")).collect()) == ["3"]
    assert sorted(r.id for r in df.where(Q.negate(Q.eq("w", "a"))).collect()) == ["3"]


def test_find_sorts_nulls_last_and_pages(spark):
    df = spark.createDataFrame([(str(i), None if i % 4 == 0 else i % 3) for i in range(20)], "id string, a int")
    page = Q.find(df, order_by=["-a"], offset=2, limit=5, select=["id"], position="pos").collect()
    ordered = sorted(df.collect(), key=lambda r: (r.a is None, -(r.a or 0), r.id))
    assert [r.id for r in sorted(page, key=lambda r: r.pos)] == [r.id for r in ordered[2:7]]
    everything = Q.find(df, order_by=["a"], position="pos").collect()
    assert [r.id for r in sorted(everything, key=lambda r: r.pos)][-5:] == sorted(r.id for r in df.collect() if r.a is None)
    assert Q.find(df, limit=0).count() == 0
    assert Q.project(df, ["a", "nope", "id"]).columns == ["a", "id"]


def test_membership_in_a_large_set_is_a_semi_join(spark):
    df = spark.createDataFrame([(str(i), i % 7) for i in range(200)], "id string, g int")
    keys = spark.createDataFrame([(i,) for i in (1, 3, 3, 99)], "g int")
    got = Q.semi_in(df, "g", keys)
    assert "LeftSemi" in got._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.id for r in got.collect()) == sorted(str(i) for i in range(200) if i % 7 in (1, 3))


def test_find_without_limit_skips_and_numbers_the_rest(spark):
    df = spark.createDataFrame([(f"{i:03d}", i % 5) for i in range(40)], "id string, a int")
    out = Q.find(df, where=Q.gt("a", 0), order_by=["-a"], offset=10, position="pos", select=["id", "a"]).collect()
    ordered = sorted([r for r in df.collect() if r.a > 0], key=lambda r: (-r.a, r.id))[10:]
    assert [r.id for r in sorted(out, key=lambda r: r.pos)] == [r.id for r in ordered]
    assert sorted(r.pos for r in out) == list(range(1, len(ordered) + 1))
