"""Jobs without a SQL form, checked against plain-Python brute force on the real tables."""

import datetime as dt
import hashlib
import json
import os
import re
import unicodedata
from collections import defaultdict

import duckdb
import pytest

from corpusflow.plans import corpus_jobs, envelope_jobs, ingest_jobs, retrieve_jobs, stream_jobs, task_jobs
from corpusflow.plans.params import STORE_CONTENT_KEY

KEY = bytes.fromhex(STORE_CONTENT_KEY)
FOLDERS = ["sf0.01", "odd"]


def canon(t):
    if t is None:
        return None
    t = t.replace("\r\n", "\n").replace("\r", "\n")
    t = unicodedata.normalize("NFC", t).casefold()
    return re.sub(r"\s+", " ", t).strip()


def cid(t):
    c = canon(t)
    return None if c is None else hashlib.blake2b(c.encode("utf-8"), key=KEY, digest_size=16).hexdigest()


def rows(folder, sql):
    con = duckdb.connect()
    for name in ["text_inputs", "corpus_rows", "embed_tasks", "task_envelopes", "embedder_vectors", "query_texts"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    subs = {}
    for seq, text, at in rows(folder, "SELECT seq, text, received_at FROM text_inputs"):
        subs[seq] = (text, at)
    stored = {r[0]: r for r in rows(folder, "SELECT id, text, created, embedding, task_id FROM corpus_rows")}
    return folder, subs, stored


def test_canonical_and_ids(spark, tables):
    folder, subs, _ = tables
    got = {r.seq: r.canonical for r in ingest_jobs.canonicalize_text(spark, folder).collect()}
    assert got == {s: canon(t) for s, (t, _) in subs.items()}
    got = {r.seq: r.id for r in ingest_jobs.content_ids(spark, folder).collect()}
    assert got == {s: cid(t) for s, (t, _) in subs.items() if t is not None}


def expected_outcomes(subs, stored):
    first = {}
    for s in sorted(subs):
        t = subs[s][0]
        if t is not None:
            first.setdefault(cid(t), s)
    out = {}
    for s, (t, _) in subs.items():
        i = cid(t)
        out[s] = (i, "null_text" if t is None else "inserted" if i not in stored and first[i] == s else "duplicate")
    return out, first


def test_ingest_outcomes_and_flags(spark, tables):
    folder, subs, stored = tables
    want, first = expected_outcomes(subs, stored)
    assert {r.seq: (r.id, r.outcome) for r in ingest_jobs.ingest_texts(spark, folder).collect()} == want
    streamed = {r.seq: (r.id, r.outcome) for r in stream_jobs.stream_ingest_texts(spark, folder).collect()}
    assert streamed == want
    flags = {r.seq: (r.stored, r.repeat) for r in ingest_jobs.flag_duplicates(spark, folder).collect()}
    assert flags == {s: (cid(t) in stored, first[cid(t)] < s) for s, (t, _) in subs.items() if t is not None}


def test_bulk_insert(spark, tables):
    folder, subs, stored = tables
    first = {}
    for s in sorted(subs):
        if subs[s][0] is not None:
            first.setdefault(cid(subs[s][0]), s)
    want = {
        s: (cid(t), "inserted" if cid(t) not in stored and first[cid(t)] == s else "duplicate")
        for s, (t, _) in subs.items()
        if t is not None
    }
    assert {r.seq: (r.id, r.outcome) for r in corpus_jobs.bulk_insert(spark, folder).collect()} == want


def test_intake_reports(spark, tables):
    folder, subs, stored = tables
    by_id = defaultdict(list)
    for s, (t, _) in subs.items():
        if t is not None:
            by_id[cid(t)].append(s)
    groups = {
        i: (len(ss), len({subs[s][0] for s in ss}), min(ss), subs[min(ss)][0], i in stored) for i, ss in by_id.items() if len(ss) >= 2
    }
    got = {r.id: (r.submissions, r.variants, r.first_seq, r.first_text, r.stored) for r in ingest_jobs.duplicate_groups(spark, folder).collect()}
    assert got == groups
    total = sum(len(v) for v in by_id.values())
    top = sorted(by_id.items(), key=lambda kv: (-len(kv[1]), kv[0]))[:20]
    got = [(r.rank, r.id, r.submissions, round(r.share, 12), r.sample_text) for r in ingest_jobs.hot_texts_topk(spark, folder).orderBy("rank").collect()]
    assert got == [(n + 1, i, len(ss), round(len(ss) / total, 12), subs[min(ss)][0]) for n, (i, ss) in enumerate(top)]
    days = defaultdict(lambda: [0, 0, set(), 0])
    for s, (t, at) in subs.items():
        d = days[at.date()]
        d[0] += 1
        d[1] += t is None
        if t is not None:
            d[2].add(cid(t))
    for i, ss in by_id.items():
        if i not in stored:
            days[subs[min(ss)][1].date()][3] += 1
    got = {r.day: (r.submissions, r.null_texts, r.distinct_ids, r.new_ids) for r in ingest_jobs.ingest_outcomes_daily(spark, folder).collect()}
    assert got == {d: (v[0], v[1], len(v[2]), v[3]) for d, v in days.items()}


def test_stale_ids_and_worklist(spark, tables):
    folder, _, stored = tables
    want = {i: (cid(r[1]), cid(r[1]) in stored) for i, r in stored.items() if cid(r[1]) != i}
    assert {r.id: (r.computed_id, r.also_stored) for r in ingest_jobs.stale_id_audit(spark, folder).collect()} == want
    items = {r.id: (r.task_id, r.payload.id, r.payload.meta, r.payload.repository) for r in ingest_jobs.embedding_worklist(spark, folder).collect()}
    assert items == {i: (r[4], i, {"track_id": i}, "raw_inputs") for i, r in stored.items() if r[3] is None}


def payload_status(p):
    if p is None or p == "":
        return "none", None
    try:
        obj = json.loads(p)
    except ValueError:
        return "malformed", None
    return ("ok", obj) if isinstance(obj, dict) else ("not_object", None)


def test_payloads_and_encoding(spark, tables):
    folder = tables[0]
    tasks = rows(folder, "SELECT id, root_id, parent_id, producer, handler, payload_ref, queue_ref FROM embed_tasks")
    got = {r.id: r for r in task_jobs.task_payloads(spark, folder).collect()}
    enc = {r.task_id: tuple(r) for r in envelope_jobs.envelope_encode(spark, folder).collect()}
    for i, root, parent, producer, handler, p, queue in tasks:
        status, obj = payload_status(p)
        r = got[i]
        assert r.payload_status == status
        if status == "ok":
            assert r.payload_json == json.dumps(obj, sort_keys=True)
            assert r.doc_id == (obj.get("id") if isinstance(obj.get("id"), str) else None)
        text = json.dumps(obj, sort_keys=True) if status == "ok" else "" if status == "none" else p
        assert enc[i] == tuple(v if v is not None else "" for v in (i, root, parent, producer, handler, text, queue, ""))


def test_export_iso_times(spark, tables):
    folder, _, stored = tables
    for r in corpus_jobs.export_documents(spark, folder).collect():
        created = stored[r.id][2]
        want = created.strftime("%Y-%m-%dT%H:%M:%S") + (f".{created.microsecond:06d}" if created.microsecond else "")
        doc = json.loads(r.json)
        assert r.created_iso == want == doc["created"] and doc["id"] == r.id and doc["text"] == stored[r.id][1]


def test_stream_embed_matches_sequential_handling(spark, tables):
    folder, _, stored = tables
    vectors = {}
    for text, vec in rows(folder, "SELECT text, embedding FROM embedder_vectors"):
        vectors[text] = vec
    has = {i: r[3] is not None for i, r in stored.items()}
    msgs = rows(folder, "SELECT message_id, task_id, payload_ref FROM task_envelopes")
    msgs.sort(key=lambda m: tuple(int(x) for x in m[0].split("-")))
    want = {}
    for mid, tid, p in msgs:
        status, obj = payload_status(p)
        doc = obj.get("id") if status == "ok" and isinstance(obj.get("id"), str) else None
        if doc is None or obj.get("repository") != "raw_inputs":
            want[mid] = (doc, "bad_payload")
        elif doc not in stored:
            want[mid] = (doc, "missing_row")
        elif has[doc]:
            want[mid] = (doc, "already_present")
        else:
            v = vectors.get(stored[doc][1])
            if v is not None and len(v) == 64:
                has[doc] = True
                want[mid] = (doc, "embedded")
            else:
                want[mid] = (doc, "failed")
    got = {r.message_id: (r.doc_id, r.outcome) for r in stream_jobs.stream_embed_backfill(spark, folder).collect()}
    assert got == want


def test_ingest_to_answer_matches_answering_the_grown_corpus(spark, tables):
    folder, subs, stored = tables
    want_out, _ = expected_outcomes(subs, stored)
    docs = {i: (r[1], r[3]) for i, r in stored.items()}
    for s, (i, o) in want_out.items():
        if o == "inserted":
            docs[i] = (subs[s][0], None)
    vectors = dict(rows(folder, "SELECT text, embedding FROM embedder_vectors"))

    def ok(v):
        return v is not None and len(v) == 64

    filled = {i: (t, v if v is not None else (vectors.get(t) if ok(vectors.get(t)) else None)) for i, (t, v) in docs.items()}
    ranked = [(i, t, v) for i, (t, v) in filled.items() if v is not None and len(v) == 64 and all(x is not None for x in v)]
    import numpy as np

    answers = {}
    for qid, query, k in rows(folder, "SELECT query_id, query, k FROM query_texts"):
        k = 10 if k is None else max(k, 0)
        q = vectors.get(query) if query is not None else None
        if not ok(q):
            answers[qid] = ("INVALID", None, [])
            continue
        qa = np.array(q, dtype=np.float64)
        scored = []
        for i, t, v in ranked:
            va = np.array(v, dtype=np.float64)
            d = np.linalg.norm(va) * np.linalg.norm(qa)
            scored.append((None if d == 0 else float(va @ qa / d), i, t))
        scored.sort(key=lambda x: (x[0] is None, -(x[0] or 0.0), x[1]))
        top = scored[:k]
        answers[qid] = ("OK", top[0][2], [i for _, i, _ in top]) if top else ("NO_RESULTS", None, [])
    got = {r.query_id: (r.status, r.response, list(r.used_source_ids)) for r in retrieve_jobs.ingest_to_answer(spark, folder).collect()}
    assert got == answers


def test_ivf_index_is_a_fixed_point(spark, tables):
    import math

    import numpy as np

    from corpusflow.plans import search_jobs

    folder = tables[0]
    vec = dict(
        rows(
            folder,
            "SELECT id, embedding FROM corpus_rows WHERE len(embedding) = 64 AND list_count(embedding) = 64 "
            "AND list_bool_or(list_transform(embedding, lambda x: x <> 0))",
        )
    )
    out = search_jobs.ann_index_build(spark, folder).collect()
    assert sorted(r.id for r in out) == sorted(vec)
    units = {i: np.array(v, dtype=np.float64) / np.linalg.norm(np.array(v, dtype=np.float64)) for i, v in vec.items()}
    cells = {}
    for r in out:
        cells.setdefault(r.cell, (np.array(r.centroid), []))[1].append(r.id)
    assert len(cells) == math.ceil(math.sqrt(len(vec)))
    order = sorted(cells)
    cu = np.stack([cells[c][0] / np.linalg.norm(cells[c][0]) for c in order])
    for c, (cent, ids) in cells.items():
        assert np.abs(np.mean([units[i] for i in ids], axis=0) - cent).max() < 1e-6
        for i in ids:
            sims = cu @ units[i]
            assert sims[order.index(c)] >= sims.max() - 1e-9


def test_ann_search_meets_its_guarantees(spark, tables):
    from corpusflow.plans import search_jobs

    folder = tables[0]
    exact = {}
    for r in search_jobs.knn_join(spark, folder).collect():
        exact.setdefault(r.query_id, {})[r.id] = (r.rank, r.score)
    approx = {}
    for r in search_jobs.ann_search(spark, folder).collect():
        approx.setdefault(r.query_id, []).append((r.rank, r.id, r.score))
    shares = []
    for q, hits in exact.items():
        got = sorted(approx.get(q, []))
        scores = [s for _, _, s in got]
        assert scores == sorted(scores, reverse=True) and len({i for _, i, _ in got}) == len(got) <= 10
        for _, i, s in got:
            if i in hits:
                assert abs(hits[i][1] - s) <= 1e-6
        shares.append(len({i for _, i, _ in got} & set(hits)) / len(hits))
    assert sum(shares) / len(shares) >= 0.9
