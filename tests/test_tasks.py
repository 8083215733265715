import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from corpusflow import schema as S
from corpusflow.operators import tasks as TK

T0 = dt.datetime(2026, 9, 1)


def task(i, parent=None, status="completed", minute=0, root=None, attempts=0):
    return (i, root, parent, "p", "h", None, status, T0 + dt.timedelta(minutes=minute), None, None, attempts, None, None, None, None)


def ev(task_id, seq, kind, minute, worker=None, err=None):
    return (task_id, seq, T0 + dt.timedelta(minutes=minute), kind, worker, f"r{seq}" if kind == "reserve" else None, err)


def test_retry_then_complete(spark):
    # Made up for the test: one task's reserve, retry, reserve and complete events.
    tasks = spark.createDataFrame([task("t", status="pending")], S.TASKS)
    log = spark.createDataFrame(
        [ev("t", 1, "reserve", 1, "w1"), ev("t", 2, "retry", 2, err="boom"), ev("t", 3, "reserve", 3, "w2"), ev("t", 3, "reserve", 3, "w2"), ev("t", 4, "complete", 4)],
        S.TRANSITIONS,
    )
    ledger, ignored = TK.rebuild_state(tasks, log)
    r = ledger.collect()[0]
    assert (r.status, r.attempts, r.last_error, r.worker_id) == ("completed", 2, None, None)
    assert r.started_at == T0 + dt.timedelta(minutes=3) and r.finished_at == T0 + dt.timedelta(minutes=4)
    assert ignored.count() == 0


def test_state_follows_seq_not_ts_and_ignores_unknown(spark):
    tasks = spark.createDataFrame([task("t", status="pending")], S.TASKS)
    log = spark.createDataFrame(
        [ev("t", 5, "fail", 1, err="late but last"), ev("t", 4, "reserve", 9, "w"), ev("t", 6, "heartbeat", 10), ev("x", 7, "reserve", 1)],
        S.TRANSITIONS,
    )
    ledger, ignored = TK.rebuild_state(tasks, log)
    r = ledger.collect()[0]
    assert (r.status, r.last_error, r.attempts) == ("failed", "late but last", 1)
    assert {x.seq: x.reason for x in ignored.collect()} == {6: "unknown_kind", 7: "unknown_task"}
    checks = {x.seq: x.verdict for x in TK.log_checks(log, tasks).collect()}
    assert checks == {4: "ok", 5: "out_of_order", 6: "unknown_kind", 7: "unknown_task"}


def tree(spark):
    rows = [task("a", minute=0), task("b", "a", minute=1), task("c", "a", minute=2), task("d", "b", "failed", minute=3)]
    return spark.createDataFrame(rows, S.TASKS)


def test_tree_report_and_walk(spark):
    tasks = tree(spark)
    d = sorted((r.ancestor_id, r.id, r.depth, r.ord) for r in TK.descendants(tasks).collect())
    assert d == [("a", "b", 1, 1), ("a", "c", 1, 3), ("a", "d", 2, 2), ("b", "d", 1, 1)]
    log = spark.createDataFrame([ev("zz", 1, "reserve", 1)], S.TRANSITIONS)
    rep = {r.id: r for r in TK.status_report(tasks, log).collect()}
    assert (rep["a"].descendant_count, rep["a"].completed, rep["a"].failed, rep["a"].tree_completed) == (3, 2, 1, False)
    assert rep["c"].tree_completed and not rep["c"].has_children
    assert (rep["zz"].exists, rep["zz"].status, rep["zz"].descendant_count) == (False, "missing", 0)


def test_roots_orphans_and_cycles(spark):
    rows = [task("r"), task("k", "r", root="wrong"), task("o", "gone", root="rec"), task("p", "o")]
    tasks = spark.createDataFrame(rows, S.TASKS)
    roots = {r.id: (r.root_id, r.differs) for r in TK.roots(tasks).collect()}
    assert roots == {"r": ("r", True), "k": ("r", True), "o": ("rec", False), "p": ("rec", True)}
    orphans = [(r.id, r.descendant_count) for r in TK.orphans(tasks).collect()]
    assert orphans == [("o", 1)]
    cyc = spark.createDataFrame([task("x", "y"), task("y", "x"), task("z")], S.TASKS)
    with pytest.raises(ValueError):
        TK.roots(cyc).collect()
    with pytest.raises(ValueError):
        TK.descendants(cyc).collect()


def test_children_rank_within_a_large_family(spark):
    rows = [task("root")] + [task(f"c{i:03d}", "root", minute=(i * 7) % 50) for i in range(120)]
    tasks = spark.createDataFrame(rows, S.TASKS)
    got = {r.id: r.rank for r in TK.children(tasks).collect()}
    order = sorted([r for r in rows if r[2] == "root"], key=lambda r: (r[7], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(order)}


def test_backlog_by_hour_matches_replaying_each_hour(spark):
    rnd = random.Random(11)
    statuses = ["pending", "reserved", "completed", "failed", "retry_scheduled"]
    tasks_rows = [task(f"t{i}", status=rnd.choice(statuses)) for i in range(25)]
    kinds = ["reserve", "complete", "fail", "retry", "heartbeat"]
    log_rows = []
    for seq in range(300):
        minute = rnd.randint(-120, 60 * 30)
        log_rows.append(ev(f"t{rnd.randint(0, 26)}", seq, rnd.choice(kinds), minute, "w"))
    tasks = spark.createDataFrame(tasks_rows, S.TASKS)
    log = spark.createDataFrame(log_rows, S.TRANSITIONS)
    hours = 30
    got = {r.hour: (r.open_tasks, r.reserved) for r in TK.backlog_by_hour(tasks, log, T0, hours).collect()}
    status_of = {"reserve": "reserved", "complete": "completed", "fail": "failed", "retry": "retry_scheduled"}
    for h in range(hours):
        end = T0 + dt.timedelta(hours=h + 1)
        state = {t[0]: t[6] for t in tasks_rows}
        for e in sorted(log_rows, key=lambda e: e[1]):
            if e[2] < end and e[3] in status_of and e[0] in state:
                state[e[0]] = status_of[e[3]]
        want = (sum(s not in ("completed", "failed") for s in state.values()), sum(s == "reserved" for s in state.values()))
        assert got[T0 + dt.timedelta(hours=h)] == want, h


def test_worker_throughput_credits_the_latest_reserve(spark):
    log = spark.createDataFrame(
        [ev("t", 1, "reserve", 0, "w1"), ev("t", 2, "reserve", 5, "w2"), ev("t", 3, "complete", 70), ev("u", 4, "fail", 80), ev("t", 2, "reserve", 5, "w2")],
        S.TRANSITIONS,
    )
    got = sorted((r.worker_id or "", r.hour.hour, r.reserves, r.completes, r.fails) for r in TK.worker_throughput(log).collect())
    assert got == [("", 1, 0, 0, 1), ("w1", 0, 1, 0, 0), ("w2", 0, 1, 0, 0), ("w2", 1, 0, 1, 0)]


def test_error_patterns(spark):
    # Made up for the test: error messages with a hex id, a count and a trace line.
    tasks = spark.createDataFrame([task("t")], S.TASKS).withColumn("last_error", F.lit("timeout after 30s on deadbeef12\ntrace"))
    log = spark.createDataFrame([("t", 1, T0, "fail", None, None, "timeout after 45s on 0123456789"), ("t", 1, T0, "fail", None, None, "timeout after 45s on 0123456789")], S.TRANSITIONS)
    rows = TK.error_summary(tasks, log).collect()
    assert [(r.pattern, r.ledger_tasks, r.events, r.example) for r in rows] == [("timeout after #s on <id>", 1, 1, "timeout after 30s on deadbeef12")]


def test_a_hot_task_gives_exact_results(spark):
    # Made up for the test: one task carries a third of all events.
    rnd = random.Random(41)
    rows = []
    for seq in range(900):
        t = "hot" if seq % 3 == 0 else f"t{rnd.randint(0, 40)}"
        kind = rnd.choice(["reserve", "complete", "fail", "retry", "heartbeat"])
        rows.append(ev(t, seq, kind, rnd.randint(0, 600), f"w{rnd.randint(0, 5)}" if kind == "reserve" else None))
    log = spark.createDataFrame(rows, S.TRANSITIONS).repartition(6)
    tasks = spark.createDataFrame([task("hot")] + [task(f"t{i}") for i in range(35)], S.TASKS)
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    try:
        got = {(r.worker_id, r.hour, r.reserves, r.completes, r.fails, r.retries) for r in TK.worker_throughput(log).collect()}
        verdicts = {r.seq: r.verdict for r in TK.log_checks(log, tasks).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    counts, last_reserve, max_ts = {}, {}, {}
    want_verdicts = {}
    known = {"hot"} | {f"t{i}" for i in range(35)}
    for t, seq, ts, kind, worker, _, _ in sorted(rows, key=lambda r: r[1]):
        if kind not in ("reserve", "complete", "fail", "retry"):
            want_verdicts[seq] = "unknown_kind"
        elif t not in known:
            want_verdicts[seq] = "unknown_task"
        elif t in max_ts and ts < max_ts[t]:
            want_verdicts[seq] = "out_of_order"
        else:
            want_verdicts[seq] = "ok"
        max_ts[t] = max(max_ts.get(t, ts), ts)
        if kind not in ("reserve", "complete", "fail", "retry"):
            continue
        w = worker if kind == "reserve" else last_reserve.get(t)
        if kind == "reserve":
            last_reserve[t] = worker
        key = (w, ts.replace(minute=0, second=0, microsecond=0))
        c = counts.setdefault(key, {"reserve": 0, "complete": 0, "fail": 0, "retry": 0})
        c[kind] += 1
    want = {(w, h, c["reserve"], c["complete"], c["fail"], c["retry"]) for (w, h), c in counts.items()}
    assert got == want
    assert verdicts == want_verdicts


def test_long_chains_and_wide_trees(spark):
    """A chain of 300 tasks, and a task with 200 children that share their time of creation by tens."""
    at = lambda i: dt.datetime(2026, 3, 2) + dt.timedelta(minutes=i)
    rows = [(f"c{i:03d}", f"c{i - 1:03d}" if i else None, at(0), "completed" if i % 3 else "failed") for i in range(300)]
    rows += [("top", None, at(0), "completed")] + [(f"k{i:03d}", "top", at(-(i // 10)), "completed") for i in range(200)]
    tasks = spark.createDataFrame(rows, "id string, parent_id string, created_at timestamp_ntz, status string").withColumn("root_id", F.lit(None).cast("string"))
    assert {(r.id, r.root_id) for r in TK.roots(tasks).collect()} == {(i, "c000" if i[0] == "c" else "top") for i, *_ in rows}
    inside = {r.id: r for r in TK.subtrees(tasks).collect()}
    for i in range(300):
        below = [s for _, _, _, s in rows[i + 1 : 300]]
        assert (inside[f"c{i:03d}"].descendant_count, inside[f"c{i:03d}"].failed) == (len(below), below.count("failed"))
    assert (inside["top"].descendant_count, inside["top"].completed) == (200, 200)
    pairs = TK.descendants(tasks)
    assert pairs.count() == 300 * 299 // 2 + 200
    order = [r.id for r in pairs.where("ancestor_id = 'top'").orderBy("ord").collect()]
    assert order == [i for _, i in sorted((created, i) for i, parent, created, _ in rows if parent == "top")]
    assert pairs.where("ancestor_id like 'c%' and (ord != depth or cast(substring(id, 2) as int) - cast(substring(ancestor_id, 2) as int) != depth)").isEmpty()
