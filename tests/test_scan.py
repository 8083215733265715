import random

from pyspark.sql import functions as F

from corpusflow.operators.scan import segmented_scan, with_position


def test_with_position_is_a_dense_total_order(spark):
    random.seed(3)
    rows = [(f"k{i:04d}", random.choice([None, 1, 2, 3])) for i in range(500)]
    df = spark.createDataFrame(rows, "id string, g int")
    out = with_position(df, [F.col("g").asc_nulls_last(), F.col("id").asc()], "pos", partitions=7).collect()
    got = [r.id for r in sorted(out, key=lambda r: r.pos)]
    want = [r[0] for r in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[0]))]
    assert got == want
    assert sorted(r.pos for r in out) == list(range(1, 501))


def test_segmented_scan_matches_brute_force_with_a_hot_group(spark):
    random.seed(5)
    rows = []
    for seq in range(1200):
        g = "hot" if seq % 3 else random.choice(["a", "b", "c"])
        rows.append((g, seq, random.choice([None, 5, 1, 9]), random.choice([None, "w1", "w2"])))
    df = spark.createDataFrame(rows, "g string, seq long, v int, w string")
    out = segmented_scan(
        df,
        ["g"],
        ["seq"],
        {"n": ("count", F.lit(1)), "s": ("sum", "v"), "m": ("max", "v"), "last_w": ("last", "w")},
        inclusive=False,
        partitions=6,
    ).collect()
    got = {r.seq: (r.n, r.s, r.m, r.last_w) for r in out}
    for g in {r[0] for r in rows}:
        prior = []
        for r in sorted([r for r in rows if r[0] == g], key=lambda r: r[1]):
            vals = [p[2] for p in prior if p[2] is not None]
            ws = [p[3] for p in prior if p[3] is not None]
            want = (len(prior), sum(vals) if vals else None, max(vals) if vals else None, ws[-1] if ws else None)
            assert got[r[1]] == want, (g, r)
            prior.append(r)
