"""Reports over the embedding-task ledger and the log of its transitions.

The ledger is a snapshot, one row per task; ``parent_id`` links make it a
forest. The transition log holds later events in ``seq`` order (rows equal
in ``seq`` are replays of one event). State follows ``seq``, never ``ts``:

=========  ===============  ========  ==========  ===========  ============  ==========
event      status           attempts  started_at  finished_at  worker, res.  last_error
=========  ===============  ========  ==========  ===========  ============  ==========
reserve    reserved         +1        event ts    null         from event    null
complete   completed        kept      kept        event ts     null          null
fail       failed           kept      kept        event ts     null          error
retry      retry_scheduled  kept      kept        null         null          error
=========  ===============  ========  ==========  ===========  ============  ==========

So the current state needs no sequential fold: attempts grow by the number of
reserves, ``started_at`` is the last reserve's time, and everything else comes
from the last event. Every per-task step is a ``groupBy`` with partial
aggregation, which keeps a task with a huge share of the events balanced.
"""

from __future__ import annotations

import datetime as dt
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.functions import payload as P
from corpusflow.functions import times as TM
from corpusflow.operators.scan import segmented_scan, with_position
from corpusflow.sources.store import checkpoint

KINDS = ["reserve", "complete", "fail", "retry"]
STATUS_OF = {"reserve": "reserved", "complete": "completed", "fail": "failed", "retry": "retry_scheduled"}
STATUSES = ["pending", "reserved", "completed", "failed", "retry_scheduled"]
FINISHED = ["completed", "failed"]


def _status_of(kind: Column) -> Column:
    out = None
    for k, s in STATUS_OF.items():
        out = (F.when(kind == k, F.lit(s)) if out is None else out.when(kind == k, F.lit(s)))
    return out


def distinct_events(transitions: DataFrame) -> DataFrame:
    """One row per ``seq`` with ``copies``, the number of identical deliveries.

    Deliveries of one event are identical rows, so grouping by every column is
    a hash aggregate (partially applied before the shuffle) that keeps one row
    per seq.
    """
    return transitions.groupBy(*transitions.columns).agg(F.count(F.lit(1)).alias("copies"))


def classify_events(events: DataFrame, tasks: DataFrame) -> DataFrame:
    """Tag each distinct event with ``ignored``: ``unknown_kind``, ``unknown_task`` or null."""
    known = tasks.select(F.col("id").alias("task_id"), F.lit(True).alias("_in_ledger"))
    return events.join(known, "task_id", "left").withColumn(
        "ignored",
        F.when(~F.col("kind").isin(KINDS), F.lit("unknown_kind")).when(
            F.col("_in_ledger").isNull(), F.lit("unknown_task")
        ),
    ).drop("_in_ledger")


def state_changes(events: DataFrame) -> DataFrame:
    """Per task: reserve count, last reserve and last event (by seq) of the applicable events."""
    ev_struct = F.struct("seq", "kind", "ts", "worker_id", "reservation_ref", "error")
    return events.groupBy("task_id").agg(
        F.count_if(F.col("kind") == "reserve").alias("_reserves"),
        F.max(F.when(F.col("kind") == "reserve", F.struct("seq", "ts"))).alias("_last_reserve"),
        F.max(ev_struct).alias("_last"),
    )


def apply_changes(tasks: DataFrame, changes: DataFrame) -> DataFrame:
    """Fold per-task changes onto the ledger; tasks without events are unchanged."""
    j = tasks.join(changes.withColumnRenamed("task_id", "id"), "id", "left")
    last = F.col("_last")
    kind = last["kind"]
    has = last.isNotNull()

    def pick(reserve, complete, fail, retry, stored):
        return (
            F.when(~has, stored)
            .when(kind == "reserve", reserve)
            .when(kind == "complete", complete)
            .when(kind == "fail", fail)
            .when(kind == "retry", retry)
        )

    null_s = F.lit(None).cast("string")
    null_t = F.lit(None).cast("timestamp_ntz")
    derived = {
        "status": F.when(has, _status_of(kind)).otherwise(F.col("status")),
        "attempts": (F.col("attempts") + F.coalesce(F.col("_reserves"), F.lit(0))).cast("int"),
        "started_at": F.coalesce(F.col("_last_reserve")["ts"], F.col("started_at")),
        "finished_at": pick(null_t, last["ts"], last["ts"], null_t, F.col("finished_at")),
        "worker_id": pick(last["worker_id"], null_s, null_s, null_s, F.col("worker_id")),
        "reservation_ref": pick(last["reservation_ref"], null_s, null_s, null_s, F.col("reservation_ref")),
        "last_error": pick(null_s, null_s, last["error"], last["error"], F.col("last_error")),
    }
    return j.select(*[derived.get(c, F.col(c)).alias(c) for c in tasks.columns])


def rebuild_state(tasks: DataFrame, transitions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current ledger after the log; returns ``(ledger, ignored events with reason)``."""
    events = classify_events(distinct_events(transitions), tasks)
    applicable = events.where(F.col("ignored").isNull())
    ignored = events.where(F.col("ignored").isNotNull()).select(
        "seq", "task_id", "kind", "ts", F.col("ignored").alias("reason")
    )
    return apply_changes(tasks, state_changes(applicable)), ignored


def log_checks(transitions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per distinct seq: ``copies`` and a verdict.

    ``unknown_kind``, then ``unknown_task``, then ``out_of_order`` (its ts is
    earlier than that of some event of the same task with a smaller seq),
    else ``ok``.
    """
    events = classify_events(distinct_events(transitions), tasks)
    ordered = segmented_scan(events, ["task_id"], ["seq"], {"_prev_max_ts": ("max", "ts")}, inclusive=False)
    verdict = F.coalesce(
        F.col("ignored"),
        F.when(F.col("ts") < F.col("_prev_max_ts"), F.lit("out_of_order")),
        F.lit("ok"),
    )
    return ordered.select("seq", "task_id", "copies", verdict.alias("verdict"), "kind", "ts", "worker_id", "reservation_ref", "error")


def retry_hotspots(transitions: DataFrame, tasks: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` tasks with the most retries plus failures in the log."""
    events = distinct_events(transitions)
    per_task = events.groupBy("task_id").agg(
        F.count_if(F.col("kind") == "reserve").alias("reserves"),
        F.count_if(F.col("kind") == "retry").alias("retries"),
        F.count_if(F.col("kind") == "fail").alias("fails"),
    )
    order = [(F.col("retries") + F.col("fails")).desc(), F.col("task_id").asc()]
    top = per_task.orderBy(*order).limit(k)
    known = tasks.select(F.col("id").alias("task_id"), F.lit(True).alias("_in"))
    # ``top`` has at most k rows; the window below is bounded by k.
    return top.join(known, "task_id", "left").select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "task_id",
        "reserves",
        "retries",
        "fails",
        F.coalesce(F.col("_in"), F.lit(False)).alias("in_ledger"),
    )


def stuck_reservations(ledger: DataFrame, as_of: dt.datetime, hold: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Tasks ``reserved`` whose reservation started more than ``hold`` before ``as_of`` (or never)."""
    now = TM.ntz_literal(as_of)
    limit = TM.ntz_literal(as_of - hold)
    held = F.floor(F.timestamp_diff("MICROSECOND", F.col("started_at"), now) / F.lit(1_000_000)).cast("long")
    return ledger.where(
        (F.col("status") == "reserved") & (F.col("started_at").isNull() | (F.col("started_at") < limit))
    ).select("id", "worker_id", "started_at", held.alias("held_seconds"))


def worker_throughput(transitions: DataFrame) -> DataFrame:
    """Per worker and hour: reserves taken and the outcomes that followed them.

    A complete, fail or retry counts for the worker of the latest earlier
    reserve of the same task (by seq), or a null worker when there is none.
    """
    events = distinct_events(transitions).where(F.col("kind").isin(KINDS))
    reserve_worker = F.when(F.col("kind") == "reserve", F.struct(F.col("worker_id").alias("w")))
    scanned = segmented_scan(
        events.withColumn("_rw", reserve_worker), ["task_id"], ["seq"], {"_prev": ("last", "_rw")}, inclusive=False
    )
    worker = F.when(F.col("kind") == "reserve", F.col("worker_id")).otherwise(F.col("_prev")["w"])
    return (
        scanned.select(worker.alias("worker_id"), F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour"), "kind")
        .groupBy("worker_id", "hour")
        .agg(
            *[
                F.count_if(F.col("kind") == k).alias(n)
                for k, n in [("reserve", "reserves"), ("complete", "completes"), ("fail", "fails"), ("retry", "retries")]
            ]
        )
    )


def error_pattern(col: Column | str) -> Column:
    """First line, hex runs of 8+ as ``<id>``, other digit runs as ``#``, trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    first = F.substring_index(c, "\n", 1)
    masked = F.regexp_replace(F.regexp_replace(first, "[0-9a-f]{8,}", "<id>"), "[0-9]+", "#")
    return F.regexp_replace(masked, r"^\s+|\s+$", "")


def error_summary(tasks: DataFrame, transitions: DataFrame) -> DataFrame:
    """Error patterns with their counts in the ledger and in the (deduplicated) log."""
    ledger = tasks.where(F.col("last_error").isNotNull()).select(
        F.col("last_error").alias("msg"), F.lit(1).alias("_l"), F.lit(0).alias("_e")
    )
    log = distinct_events(transitions).where(F.col("error").isNotNull()).select(
        F.col("error").alias("msg"), F.lit(0).alias("_l"), F.lit(1).alias("_e")
    )
    msgs = ledger.unionByName(log).select(
        error_pattern("msg").alias("pattern"), F.substring_index("msg", "\n", 1).alias("first_line"), "_l", "_e"
    )
    return msgs.groupBy("pattern").agg(
        F.sum("_l").cast("long").alias("ledger_tasks"),
        F.sum("_e").cast("long").alias("events"),
        F.min("first_line").alias("example"),
    )


def wait_run_times(tasks: DataFrame) -> DataFrame:
    """Per handler: counts, mean wait before start and mean/max run time of completed tasks."""
    wait = TM.seconds_between("started_at", "created_at")
    done = (F.col("status") == "completed") & F.col("started_at").isNotNull() & F.col("finished_at").isNotNull()
    run = F.when(done, TM.seconds_between("finished_at", "started_at"))
    return tasks.groupBy("handler").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count("started_at").alias("started"),
        F.avg(F.when(F.col("started_at").isNotNull(), wait)).alias("mean_wait_s"),
        F.count_if(done).alias("completed"),
        F.avg(run).alias("mean_run_s"),
        F.max(run).alias("max_run_s"),
    )


def latency_quantiles(tasks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 run time of completed tasks per handler (mergeable sketches)."""
    done = tasks.where(
        (F.col("status") == "completed") & F.col("started_at").isNotNull() & F.col("finished_at").isNotNull()
    ).select("handler", TM.seconds_between("finished_at", "started_at").alias("run_s"))
    q = F.percentile_approx("run_s", [0.5, 0.9, 0.99], accuracy)
    return done.groupBy("handler").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "handler", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def backlog_by_hour(tasks: DataFrame, transitions: DataFrame, start: dt.datetime, hours: int) -> DataFrame:
    """Open and reserved task counts at the end of each hour of a window.

    The state at hour h applies, in seq order, only the events with ts before
    the end of h. A task's status at h is that of its largest-seq event among
    those, so it changes only at hours where that event changes. Each change
    becomes +1/-1 deltas; the hourly counts are the baseline (the snapshot)
    plus the running sum of deltas over the (bounded) hour grid.
    """
    spark = tasks.sparkSession
    events = classify_events(distinct_events(transitions), tasks).where(F.col("ignored").isNull())
    t0 = TM.ntz_literal(start)
    hour_ix = F.floor(F.timestamp_diff("MINUTE", t0, F.col("ts")) / F.lit(60)).cast("long")
    per_hour = (
        events.select("task_id", F.greatest(hour_ix, F.lit(0)).alias("h"), F.struct("seq", "kind").alias("ev"))
        .where(F.col("h") < hours)
        .groupBy("task_id", "h")
        .agg(F.max("ev").alias("ev"))
    )
    scanned = segmented_scan(per_hour, ["task_id"], ["h"], {"_prev": ("max", "ev")}, inclusive=False)
    stored = tasks.select(F.col("id").alias("task_id"), F.col("status").alias("_stored"))
    s = scanned.join(stored, "task_id").select(
        "h",
        F.coalesce(_status_of(F.col("_prev")["kind"]), F.col("_stored")).alias("before"),
        _status_of(F.greatest(F.col("_prev"), F.col("ev"))["kind"]).alias("after"),
    )

    def is_open(c):
        return (~c.isin(FINISHED)).cast("int")

    def is_reserved(c):
        return (c == "reserved").cast("int")

    deltas = s.groupBy("h").agg(
        F.sum(is_open(F.col("after")) - is_open(F.col("before"))).alias("d_open"),
        F.sum(is_reserved(F.col("after")) - is_reserved(F.col("before"))).alias("d_res"),
    )
    base = tasks.agg(F.sum(is_open(F.col("status"))).alias("o"), F.sum(is_reserved(F.col("status"))).alias("r"))
    grid = spark.range(hours).withColumnRenamed("id", "h")
    running = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    # The grid has ``hours`` rows, so this window is bounded.
    return (
        grid.join(deltas, "h", "left")
        .join(F.broadcast(base), F.lit(True))
        .select(
            F.timestamp_add("HOUR", F.col("h"), t0).alias("hour"),
            (F.col("o") + F.sum(F.coalesce("d_open", F.lit(0))).over(running)).cast("long").alias("open_tasks"),
            (F.col("r") + F.sum(F.coalesce("d_res", F.lit(0))).over(running)).cast("long").alias("reserved"),
        )
    )


def lookup(tasks: DataFrame, keys: DataFrame) -> DataFrame:
    """Ledger rows for each distinct key in ``keys.task_id``; misses give nulls and ``found`` false."""
    rows = tasks.select(F.col("id").alias("task_id"), "status", "attempts", "created_at", F.lit(True).alias("_f"))
    return (
        keys.select("task_id").distinct()
        .join(rows, "task_id", "left")
        .select("task_id", F.coalesce("_f", F.lit(False)).alias("found"), "status", "attempts", "created_at")
    )


def children(tasks: DataFrame) -> DataFrame:
    """Each task with a parent and its 1-based rank among its siblings by (created_at, id)."""
    kids = tasks.where(F.col("parent_id").isNotNull()).select("id", "parent_id", "created_at")
    ranked = segmented_scan(kids, ["parent_id"], ["created_at", "id"], {"rank": ("count", F.lit(1))}, inclusive=True)
    return ranked.select("id", "parent_id", F.col("rank").cast("int").alias("rank"))


def backlog(tasks: DataFrame) -> DataFrame:
    """Unfinished tasks (status neither completed nor failed), oldest first, with positions."""
    open_tasks = tasks.where(~F.col("status").isin(FINISHED)).select("id", "status", "created_at")
    return with_position(open_tasks, [F.col("created_at").asc_nulls_last(), F.col("id").asc()]).select(
        "pos", "id", "status", "created_at"
    )


def _parent_links(tasks: DataFrame) -> DataFrame:
    """(``id``, ``up``) for each task whose parent is in the ledger."""
    known = tasks.select(F.col("id").alias("parent_id"))
    return tasks.select("id", "parent_id").join(known, "parent_id", "left_semi").select("id", F.col("parent_id").alias("up"))


def _followed(rows: DataFrame, key: list[str], sums: list[str]) -> DataFrame:
    """Follow each row's pointer to the end of its chain, adding up ``sums`` on the way.

    ``rows`` have the columns ``key``, a pointer to another key (the same names with
    ``next_`` before them; null at the end of a chain) and ``sums``. Each round
    jumps twice as far as the one before, so a chain of a thousand rows takes ten.
    Returns ``key``, the key of the chain's end (``end_``) and the sums over the
    chain from the row on. Chains that never end are an error.
    """
    pointer, end = [f"next_{k}" for k in key], [f"end_{k}" for k in key]
    ended = F.col(pointer[0]).isNull()
    state = checkpoint(rows.select(*key, *pointer, *[F.when(ended, F.col(k)).alias(e) for k, e in zip(key, end)], *sums))
    longest = state.count()
    for jump in count():
        open_rows = state.where(~ended)
        if open_rows.isEmpty():
            return state.drop(*pointer)
        if 2**jump > longest:
            raise ValueError("parent links form a cycle")
        ahead = state.select(*[F.col(k).alias(n) for k, n in zip(key, pointer)], *[F.col(c).alias(f"_{c}") for c in (*pointer, *end, *sums)])
        moved = open_rows.drop(*end).join(ahead, pointer)
        moved = moved.select(*key, *[F.col(f"_{c}").alias(c) for c in (*pointer, *end)], *[(F.col(c) + F.col(f"_{c}")).alias(c) for c in sums])
        state = checkpoint(state.where(ended).union(moved))


def tops(tasks: DataFrame) -> DataFrame:
    """The highest task above each one (itself, if it has no parent in the ledger): (``id``, ``top``)."""
    links = tasks.select("id").join(_parent_links(tasks), "id", "left")
    return _followed(links.select("id", F.col("up").alias("next_id")), ["id"], []).select("id", F.col("end_id").alias("top"))


def roots(tasks: DataFrame) -> DataFrame:
    """Computed root per task beside the recorded one, and whether they differ.

    A top without a parent is the root of its tree; one whose parent is missing
    passes on its recorded root.
    """
    root = F.when(F.col("parent_id").isNull(), F.col("id")).otherwise(F.col("root_id"))
    computed = tops(tasks).join(tasks.select(F.col("id").alias("top"), root.alias("root_id")), "top").select("id", "root_id")
    return computed.join(tasks.select("id", F.col("root_id").alias("recorded_root")), "id").select(
        "id", "root_id", "recorded_root", (~F.col("root_id").eqNullSafe(F.col("recorded_root"))).alias("differs")
    )


def subtrees(tasks: DataFrame) -> DataFrame:
    """Each subtree of a task with children or parent as an interval of the depth-first walk.

    The walk enters and leaves every task; siblings come in creation order. With
    the steps linked into a chain per tree, running sums from the chain's end say
    how many tasks, and how many of each status, are entered from a step on. The
    difference between entering and leaving a task is its subtree. Returns ``id``,
    ``from_here`` (tasks entered from this one to the end of its tree),
    ``descendant_count`` and the descendants' number for each status.
    """
    links = checkpoint(_parent_links(tasks))
    kids = links.join(tasks.select("id", "created_at"), "id")
    ordered = checkpoint(with_position(kids, [F.col("up").asc(), F.col("created_at").asc(), F.col("id").asc()]).select("id", "up", "pos"))
    first = ordered.groupBy(F.col("up").alias("id")).agg(F.min_by("id", "pos").alias("first"))
    follower = ordered.select((F.col("pos") - 1).alias("pos"), "up", F.col("id").alias("follower"))
    members = links.select("id").union(links.select(F.col("up").alias("id"))).distinct()
    nodes = members.join(tasks.select("id", "status"), "id").join(first, "id", "left")
    nodes = nodes.join(ordered.join(follower, ["pos", "up"], "left").select("id", "up", "follower"), "id", "left")

    is_status = {s: (F.col("status") == s).cast("long") for s in STATUSES}
    step = lambda side, next_id, next_side, counts: F.struct(
        F.lit(side).alias("side"), next_id.alias("next_id"), next_side.alias("next_side"), *[c.cast("long").alias(name) for name, c in counts.items()]
    )
    enter = step(0, F.coalesce("first", "id"), F.when(F.col("first").isNull(), 1).otherwise(0), {"tasks": F.lit(1)} | is_status)
    after = F.when(F.col("follower").isNotNull(), 0).when(F.col("up").isNotNull(), 1)
    leave = step(1, F.coalesce("follower", "up"), after, {"tasks": F.lit(0)} | {s: F.lit(0) for s in STATUSES})
    sums = ["tasks", *STATUSES]
    walked = _followed(nodes.select("id", "status", F.inline(F.array(enter, leave))).drop("status"), ["id", "side"], sums)
    own = F.when(F.col("side") == 0, 1).otherwise(-1)
    inside = walked.groupBy("id").agg(F.max("tasks").alias("from_here"), *[F.sum(own * F.col(c)).alias(c) for c in sums])
    inside = inside.join(tasks.select("id", "status"), "id")
    return inside.select("id", "from_here", (F.col("tasks") - 1).alias("descendant_count"), *[(F.col(s) - is_status[s]).alias(s) for s in STATUSES])


def descendants(tasks: DataFrame) -> DataFrame:
    """Every (ancestor, descendant) pair with relative depth and position in the walk below the ancestor.

    Pairs are found by jumps of twice the length each round. A descendant's
    position is the distance between the two tasks in the depth-first walk.
    """
    walk = checkpoint(subtrees(tasks).select("id", "from_here"))
    jumps = checkpoint(_parent_links(tasks))
    pairs, step = jumps.select("id", F.col("up").alias("ancestor_id"), F.lit(1).alias("depth")), 1
    while not jumps.isEmpty():
        further = jumps.select(F.col("id").alias("ancestor_id"), "up")
        pairs = checkpoint(pairs.union(pairs.join(further, "ancestor_id").select("id", F.col("up").alias("ancestor_id"), F.col("depth") + step)))
        jumps = checkpoint(jumps.join(jumps.select(F.col("id").alias("up"), F.col("up").alias("_up")), "up").select("id", F.col("_up").alias("up")))
        step *= 2
    above = walk.select(F.col("id").alias("ancestor_id"), F.col("from_here").alias("_above"))
    return pairs.join(walk, "id").join(above, "ancestor_id").select(
        "ancestor_id", "id", F.col("depth").cast("int").alias("depth"), (F.col("_above") - F.col("from_here")).cast("int").alias("ord")
    )


def status_report(tasks: DataFrame, transitions: DataFrame) -> DataFrame:
    """Per task id (ledger ids plus ids seen in the log): status and counts over all descendants."""
    keys = tasks.select("id").unionByName(transitions.select(F.col("task_id").alias("id"))).distinct()
    ledger = tasks.select("id", F.col("status").alias("_status"), F.lit(True).alias("_exists"))
    j = keys.join(ledger, "id", "left").join(subtrees(tasks), "id", "left")
    exists = F.coalesce(F.col("_exists"), F.lit(False))
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return j.select(
        "id",
        exists.alias("exists"),
        F.when(exists, F.col("_status")).otherwise(F.lit("missing")).alias("status"),
        (number("descendant_count") > 0).alias("has_children"),
        number("descendant_count").alias("descendant_count"),
        *[number(s).alias(s) for s in STATUSES],
        (exists & (F.col("_status") == "completed") & (number("completed") == number("descendant_count"))).alias("tree_completed"),
    )


def orphans(tasks: DataFrame) -> DataFrame:
    """Tasks whose parent is missing from the ledger, with the size of their subtree."""
    lonely = tasks.where(F.col("parent_id").isNotNull()).join(tasks.select(F.col("id").alias("parent_id")), "parent_id", "left_anti")
    return lonely.join(subtrees(tasks).select("id", "descendant_count"), "id", "left").select(
        "id", "parent_id", "root_id", F.coalesce("descendant_count", F.lit(0)).cast("long").alias("descendant_count")
    )


def payloads(tasks: DataFrame) -> DataFrame:
    """Decode each payload and re-encode it as sorted-key JSON, with a status."""
    d = P.payload_details("payload_ref")
    return tasks.select("id", d.alias("_d")).select(
        "id",
        F.col("_d")["payload_status"].alias("payload_status"),
        F.col("_d")["doc_id"].alias("doc_id"),
        F.col("_d")["repository"].alias("repository"),
        F.col("_d")["track_id"].alias("track_id"),
        F.col("_d")["payload_json"].alias("payload_json"),
    )


def corpus_ledger_reconcile(corpus: DataFrame, tasks: DataFrame) -> DataFrame:
    """Cross-check each stored document against its embedding task."""
    t = tasks.select(
        F.col("id").alias("task_id"),
        F.col("status").alias("task_status"),
        P.payload_details("payload_ref").alias("_payload"),
        F.lit(True).alias("_t"),
    ).withColumn("_pid", F.col("_payload")["doc_id"])
    j = corpus.select("id", "task_id", "embedding").join(t, "task_id", "left")
    finding = (
        F.when(F.col("task_id").isNull(), F.lit("no_task_id"))
        .when(F.col("_t").isNull(), F.lit("task_missing"))
        .when(~F.coalesce(F.col("_pid") == F.col("id"), F.lit(False)), F.lit("payload_mismatch"))
        .when((F.col("task_status") == "completed") & F.col("embedding").isNull(), F.lit("completed_without_vector"))
        .when(F.col("embedding").isNotNull() & (F.col("task_status") != "completed"), F.lit("vector_without_completion"))
        .otherwise(F.lit("ok"))
    )
    return j.select("id", "task_id", "task_status", finding.alias("finding"))
