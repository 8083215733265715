"""Jobs give the same results whatever the session time zone is."""

import pytest

from corpusflow.plans import embed_jobs, envelope_jobs, listing_jobs, search_jobs, task_jobs

from test_reference_sql import duck, norm

CASES = [
    (listing_jobs.tasks_created_since, listing_jobs.TASKS_CREATED_SINCE_SQL),
    (listing_jobs.tasks_finished_before, listing_jobs.TASKS_FINISHED_BEFORE_SQL),
    (task_jobs.stuck_reservations, task_jobs.STUCK_RESERVATIONS_SQL),
    (task_jobs.backlog_by_hour, task_jobs.HOURLY_BACKLOG_SQL),
    (task_jobs.worker_throughput, task_jobs.WORKER_HOURLY_SQL),
    (envelope_jobs.decode_envelopes, envelope_jobs.DECODED_MESSAGES_SQL),
    (embed_jobs.embedding_coverage, embed_jobs.DAILY_COVERAGE_SQL),
    (search_jobs.vector_topk_filtered, search_jobs.TOP10_ALL_ONES_SINCE_AUGUST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_other_session_zone(spark, sf_small, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = sorted((norm(tuple(r)) for r in job(spark, sf_small).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = sorted((norm(tuple(r)) for r in duck(sf_small, sql)), key=repr)
    assert got == want


def test_ingest_time_is_wall_clock(spark, sf_small):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        from corpusflow.operators import ingest as G
        from corpusflow.plans.params import INGEST_NOW

        rows = G.new_rows(spark.createDataFrame([("a" * 32, "t")], "id string, text string"), INGEST_NOW).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows[0].created == INGEST_NOW
