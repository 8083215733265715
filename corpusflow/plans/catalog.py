"""Every job by name, for the command line."""

from __future__ import annotations

from corpusflow.plans import (
    corpus_jobs,
    embed_jobs,
    envelope_jobs,
    ingest_jobs,
    listing_jobs,
    maintenance_jobs,
    retrieve_jobs,
    search_jobs,
    stream_jobs,
    task_jobs,
)

JOBS = {
    job.__name__: job
    for module in (
        corpus_jobs,
        embed_jobs,
        envelope_jobs,
        ingest_jobs,
        listing_jobs,
        maintenance_jobs,
        retrieve_jobs,
        search_jobs,
        stream_jobs,
        task_jobs,
    )
    for job in vars(module).values()
    if callable(job)
    and getattr(job, "__module__", None) == module.__name__
    and not job.__name__.startswith("_")
    and job.__code__.co_varnames[:2] == ("spark", "tables_dir")
    # Jobs that need more than a folder of tables are called from Python.
    and job.__code__.co_argcount - len(job.__defaults__ or ()) == 2
    and job.__annotations__.get("return") == "DataFrame"
}
