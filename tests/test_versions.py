import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from corpusflow import schema as S
from corpusflow.functions.text import content_digest
from corpusflow.operators import versions as VE
from corpusflow.plans import maintenance_jobs as MJ
from corpusflow.plans.params import STORE_CONTENT_KEY

T0, T1 = dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 3)


def test_versions_are_compared_row_by_row(spark):
    row = ("same", T0, [1.0, None], None)
    before = [("a", *row), ("b", *row), ("c", *row), ("d", "x", T0, None, None), ("e", *row)]
    after = [("a", *row), ("b", "other", T0, [1.0, None], None), ("c", "same", T0, [1.0, 2.0], None), ("d", "x", T0, None, "task"), ("f", "new", T1, [0.0, 0.0], None)]
    got = VE.compare(spark.createDataFrame(before, S.CORPUS), spark.createDataFrame(after, S.CORPUS), dim=2)
    want = {"a": ("unchanged", False), "b": ("updated", False), "c": ("updated", True), "d": ("updated", False), "e": ("deleted", False), "f": ("added", False)}
    assert {r.id: (r.change, r.searchable) for r in got.collect()} == want


def test_rekeying_merges_equal_texts_and_payloads_follow(spark):
    key = "0b" * 32
    rows = [("z", "Hello", T0, None, "t1"), ("a", "HELLO ", T1, [1.0], "t2"), ("b", "hello", T0, None, None), ("c", "Other", T0, [2.0], None)]
    got = VE.rekey(spark.createDataFrame(rows, S.CORPUS), key)
    hello, other = (content_digest(t, bytes.fromhex(key)) for t in ("hello", "other"))
    assert sorted(map(tuple, got.collect())) == sorted([(hello, "hello", T0, [1.0], None, ["a", "b", "z"]), (other, "Other", T0, [2.0], None, ["c"])])
    again = VE.rekey(got.select(*S.CORPUS_COLUMNS), key)
    assert sorted(map(tuple, again.drop("old_ids").collect())) == sorted(map(tuple, got.drop("old_ids").collect()))

    # Made-up payloads, one of them cut short.
    payloads = ['{"id": "a", "meta": {"track_id": "z", "x": 1}, "repository": "r"}', '{"id": "gone", "meta": null}', '["a"]', '{"id": "a', None, '{"id": "c"}']
    tasks = spark.createDataFrame([(str(i), p, i) for i, p in enumerate(payloads)], "id string, payload_ref string, attempts int")
    renamed = got.select(F.explode("old_ids").alias("old_id"), F.col("id").alias("new_id"))
    found = [r.payload_ref for r in VE.repoint_payloads(tasks, renamed).orderBy("id").collect()]
    assert json.loads(found[0]) == {"id": hello, "meta": {"track_id": hello, "x": 1}, "repository": "r"}
    assert found[1:5] == payloads[1:5] and json.loads(found[5]) == {"id": other}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_nightly_update_equals_its_steps_by_hand(spark, data_root, name):
    load = lambda table: spark.read.parquet(f"{data_root}/{name}/{table}.parquet").collect()
    stored = {r["id"]: [r["text"], r["created"], r["embedding"], r["task_id"]] for r in load("corpus_rows")}
    fields, usable = ["text", "created", "embedding", "task_id"], lambda v: len(v) == 64 and None not in v
    current = {k: list(v) for k, v in stored.items()}
    for r in sorted(load("corpus_patches"), key=lambda r: r["seq"]):
        key, named = r["id"].strip().lower(), [f for f in fields if f in r["fields"]]
        bad = [f for f in named if (f in ("text", "created") and r[f] is None) or (f == "embedding" and r[f] is not None and not usable(r[f]))]
        if key in current and not bad:
            for f in named:
                current[key][fields.index(f)] = r[f]
    for r in load("embed_tasks"):
        if r["status"] in ("cancelled", "expired"):
            try:
                payload = json.loads(r["payload_ref"] or "")
            except ValueError:
                continue
            if isinstance(payload, dict) and isinstance(payload.get("id"), str):
                current.pop(payload["id"], None)
    for r in sorted(load("text_inputs"), key=lambda r: r["seq"]):
        key = content_digest(r["text"], bytes.fromhex(STORE_CONTENT_KEY))
        if key is not None and key not in current:
            current[key] = [r["text"], dt.datetime(2026, 9, 8), None, "new"]
    vectors = {r["text"]: r["embedding"] for r in load("embedder_vectors") if r["embedding"] is not None and len(r["embedding"]) == 64}
    for value in current.values():
        if value[2] is None:
            value[2] = vectors.get(value[0])
    want = {}
    for key in stored.keys() | current.keys():
        old, new = stored.get(key), current.get(key)
        change = "added" if old is None else "deleted" if new is None else "unchanged" if old == new else "updated"
        want[key] = (change, bool(new and new[2] and usable(new[2]) and any(new[2])))
    assert {r.id: (r.change, r.searchable) for r in MJ.nightly_corpus_update(spark, f"{data_root}/{name}").collect()} == want


def test_every_stored_id_is_rekeyed_once(spark, sf_small):
    old = [i for r in MJ.rekey_corpus(spark, sf_small).select("old_ids").collect() for i in r.old_ids]
    assert sorted(old) == sorted(r.id for r in spark.read.parquet(f"{sf_small}/corpus_rows.parquet").select("id").collect())
