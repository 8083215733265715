"""What jobs leave behind for later jobs: corpus versions, rejects, quarantine and work items."""

import glob
import os

import pytest

from corpusflow import schema as S
from corpusflow.operators import embed as E
from corpusflow.operators import search as SR
from corpusflow.plans import corpus_jobs, ingest_jobs
from corpusflow.sources import read_table
from corpusflow.sources.store import work_root
from corpusflow.sources.tables import read_corpus_version


def written_by(spark, job, run):
    """Run ``job`` and return its rows and the folder it wrote."""
    pattern = os.path.join(work_root(spark).removeprefix("file:"), "runs", f"{job}-*")
    before = set(glob.glob(pattern))
    rows = run().collect()
    (folder,) = set(glob.glob(pattern)) - before
    return rows, folder


@pytest.mark.parametrize("job, run", [("ingest_texts", ingest_jobs.ingest_texts), ("bulk_insert", corpus_jobs.bulk_insert)])
def test_grown_corpus_is_readable_as_a_whole(spark, sf_tiny, job, run):
    rows, folder = written_by(spark, job, lambda: run(spark, sf_tiny))
    before = read_table(spark, sf_tiny, "corpus_rows")
    after = read_corpus_version(spark, os.path.join(folder, "corpus"))
    inserted = {r.id for r in rows if r.outcome == "inserted"}
    assert inserted
    assert before.exceptAll(after).isEmpty()
    assert sorted(r.id for r in after.join(before, "id", "left_anti").collect()) == sorted(inserted)
    # A rerun on the written corpus has nothing left to insert.
    assert after.count() == before.count() + len(inserted)
    rejected = spark.read.parquet(os.path.join(folder, "quarantine" if job == "ingest_texts" else "rejects"))
    wanted = "null_text" if job == "ingest_texts" else "duplicate"
    assert sorted(r.seq for r in rejected.collect()) == sorted(r.seq for r in rows if r.outcome == wanted)
    if job == "ingest_texts":
        assert spark.read.parquet(os.path.join(folder, "work_items")).count() == len(inserted)


def test_backfill_embeds_each_text_once(spark, tmp_path):
    calls = str(tmp_path / "calls")

    def factory():
        def embed(texts):
            with open(calls, "a") as log:
                log.writelines(t + "\n" for t in texts)
            return [[1.0, 2.0] for _ in texts]

        return embed

    corpus = spark.createDataFrame([(f"{i:032x}", f"text {i}", None, None, None) for i in range(10)], "id string, text string, created timestamp_ntz, embedding array<float>, task_id string")
    filled, outcomes = E.backfill(corpus, E.BatchEmbedder(factory), dim=2)
    assert outcomes.where("outcome = 'embedded'").count() == 10
    assert filled.where("embedding is not null").count() == 10
    with open(calls) as log:
        assert sorted(log.read().split("\n")[:-1]) == sorted(f"text {i}" for i in range(10))


def test_vector_with_nan_ranks_last(spark):
    rows = [("a", [float("nan"), 1.0]), ("b", [1.0, 0.0]), ("c", [0.0, 1.0])]
    corpus = spark.createDataFrame(rows, f"id string, embedding {S.VECTOR.simpleString()}")
    got = [(r["rank"], r.id, r.score) for r in SR.topk(corpus, [1.0, 0.0], k=3, dim=2).orderBy("rank").collect()]
    assert got == [(1, "b", 1.0), (2, "c", 0.0), (3, "a", None)]
