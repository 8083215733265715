import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from corpusflow import schema as S
from corpusflow.operators import embed as E
from corpusflow.operators import ingest as G
from corpusflow.operators import tasks as TK
from corpusflow.streaming import embed as SE
from corpusflow.streaming import ingest as SI
from corpusflow.streaming import tasks as ST

NOW = dt.datetime(2026, 9, 8)
KEY = bytes(range(32))
T0 = dt.datetime(2026, 9, 1)


def write_file(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_stream_ingest_equals_batch_after_restart(spark):
    src, out, ck = (tempfile.mkdtemp(prefix="cf-") for _ in range(3))
    stored_text = "Already stored"
    from corpusflow.functions.text import content_digest

    base = spark.createDataFrame([(content_digest(stored_text, KEY), stored_text, T0, None, None)], S.CORPUS)
    first = [(5, "Hello  world", T0), (5, "Hello  world", T0), (7, None, T0), (8, "already STORED", T0)]
    second = [(2, "hello world", T0), (9, "Other", T0), (5, "Hello  world", T0)]
    third = [(1, "OTHER ", T0), (10, "", T0), (11, " ", T0)]
    write_file(spark, first, S.TEXT_INPUTS, src, "part-1")
    q = SI.start(stream_of(spark, src, S.TEXT_INPUTS), base, out, ck, KEY, NOW)
    q.awaitTermination()
    write_file(spark, second, S.TEXT_INPUTS, src, "part-2")
    write_file(spark, third, S.TEXT_INPUTS, src, "part-3")
    q = SI.start(stream_of(spark, src, S.TEXT_INPUTS), base, out, ck, KEY, NOW)
    q.awaitTermination()
    streamed = sorted((r.seq, r.id, r.outcome) for r in SI.outcomes(spark, out).collect())
    allrows = spark.createDataFrame(first + second + third, S.TEXT_INPUTS)
    subs = G.with_content_ids(G.distinct_submissions(allrows), KEY)
    batch_out, batch_rows, _ = G.ingest(subs, base, NOW)
    assert streamed == sorted((r.seq, r.id, r.outcome) for r in batch_out.collect())
    got_corpus = sorted((r.id, r.text) for r in SI.corpus(spark, base, out).collect())
    assert got_corpus == sorted((r.id, r.text) for r in base.unionByName(batch_rows).collect())
    work = spark.read.option("basePath", os.path.join(out, "work_items")).parquet(os.path.join(out, "work_items"))
    assert work.count() == batch_rows.count() == 3


def test_stream_task_state_equals_batch(spark):
    src, out, ck = (tempfile.mkdtemp(prefix="cf-") for _ in range(3))
    tasks = spark.createDataFrame(
        [(t, None, None, "p", "h", None, "pending", T0, None, None, 1, None, None, None, None) for t in ("a", "b")], S.TASKS
    )

    def e(t, seq, kind, minute, err=None):
        return (t, seq, T0 + dt.timedelta(minutes=minute), kind, "w" if kind == "reserve" else None, "r" if kind == "reserve" else None, err)

    part1 = [e("a", 3, "complete", 3), e("a", 1, "reserve", 1), e("b", 2, "reserve", 2)]
    part2 = [e("a", 1, "reserve", 1), e("a", 2, "retry", 9, "x"), e("b", 6, "fail", 4, "bad"), e("zz", 7, "reserve", 1), e("a", 8, "heartbeat", 1)]
    write_file(spark, part1, S.TRANSITIONS, src, "p1")
    ST.start(stream_of(spark, src, S.TRANSITIONS), tasks, out, ck).awaitTermination()
    current, _ = TK.rebuild_state(tasks, spark.createDataFrame(part1, S.TRANSITIONS))
    assert sorted(map(tuple, ST.ledger(spark, out).collect())) == sorted(map(tuple, current.collect()))
    write_file(spark, part2, S.TRANSITIONS, src, "p2")
    # The ledger goes on from what is stored, not from the table given at a restart.
    ST.start(stream_of(spark, src, S.TRANSITIONS), tasks.limit(0), out, ck).awaitTermination()
    streamed = sorted(tuple(r) for r in ST.ledger(spark, out).collect())
    batch, _ = TK.rebuild_state(tasks, spark.createDataFrame(part1 + part2, S.TRANSITIONS))
    assert streamed == sorted(tuple(r) for r in batch.collect())


def test_stream_embed_is_idempotent(spark):
    src, out, ck = (tempfile.mkdtemp(prefix="cf-") for _ in range(3))
    base = spark.createDataFrame(
        [("d1", "alpha", T0, None, "t1"), ("d2", "beta", T0, [1.0, 0.0], "t2"), ("d3", "gamma", T0, None, "t3")], S.CORPUS
    )
    vectors = spark.createDataFrame([("alpha", [0.5, 0.5]), ("gamma", [1.0])], S.EMBEDDER_VECTORS)

    def msg(mid, doc, repo="raw_inputs"):
        payload = f'{{"id": "{doc}", "meta": {{"track_id": "{doc}"}}, "repository": "{repo}"}}' if doc else "{}"
        return (mid, "task-" + mid, "", "", "p", "h", payload, "", "")

    write_file(spark, [msg("1-0", "d1"), msg("1-1", "d2"), msg("2-0", "d1"), msg("2-1", "d3"), msg("2-2", None), msg("3-0", "nope")], S.ENVELOPES, src, "a")
    SE.start(stream_of(spark, src, S.ENVELOPES), base, E.LookupEmbedder(vectors), out, ck, dim=2).awaitTermination()
    write_file(spark, [msg("4-0", "d1"), msg("4-1", "d3")], S.ENVELOPES, src, "b")
    SE.start(stream_of(spark, src, S.ENVELOPES), base, E.LookupEmbedder(vectors), out, ck, dim=2).awaitTermination()
    got = {r.message_id: r.outcome for r in SE.outcomes(spark, out).collect()}
    assert got == {
        "1-0": "embedded",
        "1-1": "already_present",
        "2-0": "already_present",
        "2-1": "failed",
        "2-2": "bad_payload",
        "3-0": "missing_row",
        "4-0": "already_present",
        "4-1": "failed",
    }
    tasks = {r.message_id: (r.task_id, r.status) for r in spark.read.parquet(f"{out}/task_outcomes/*").collect()}
    done = ("embedded", "already_present")
    assert tasks == {m: ("task-" + m, "completed" if outcome in done else "failed") for m, outcome in got.items()}
    final = {r.id: r.embedding for r in SE.corpus(spark, base, out).collect()}
    assert final["d1"] == [0.5, 0.5] and final["d3"] is None and final["d2"] == [1.0, 0.0]


def test_decode_stream_after_restart_equals_batch(spark):
    from corpusflow.operators import envelopes as EV
    from corpusflow.streaming import envelopes as SV

    src, out, ck = (tempfile.mkdtemp(prefix="cf-") for _ in range(3))
    as_of = dt.datetime(2026, 9, 5, 12)
    # Made up for the test, including a truncated payload and a bad time.
    first = [("1-0", "a", "", "", "p", "h", "", "", ""), ("2-0", "b", "r", "", "p", "h", '{"id": "x', "", "")]
    second = [("3-0", "c", "", "", "p", "h", "{}", "", "2026-09-06T00:00:00+00:00"), ("4-0", "d", "", "", "p", "h", "", "", "soon")]
    write_file(spark, first, S.ENVELOPES, src, "a")
    SV.start(stream_of(spark, src, S.ENVELOPES), as_of, out, ck).awaitTermination()
    write_file(spark, second, S.ENVELOPES, src, "b")
    SV.start(stream_of(spark, src, S.ENVELOPES), as_of, out, ck).awaitTermination()
    SV.start(stream_of(spark, src, S.ENVELOPES), as_of, out, ck).awaitTermination()
    decoded, quarantine = EV.decode(spark.createDataFrame(first + second, S.ENVELOPES), as_of)
    assert sorted(map(tuple, SV.decoded(spark, out).collect())) == sorted(map(tuple, decoded.collect()))
    assert sorted(map(tuple, SV.quarantined(spark, out).collect())) == sorted(map(tuple, quarantine.collect()))


def test_a_micro_batch_leaves_the_stored_table_where_it_is(spark, sf_small):
    from corpusflow.streaming.batches import matching

    stored = spark.read.parquet(f"{sf_small}/corpus_rows.parquet")
    keys = stored.select("id").limit(3).persist()
    found = matching(stored, keys)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert found.count() == 3
