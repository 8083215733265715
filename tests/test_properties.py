"""Properties: canonical-form laws on generated text; results independent of partitioning."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from corpusflow.functions import text as TX
from corpusflow.operators import ingest as G
from corpusflow.operators import tasks as TK
from corpusflow.sources import read_table

WHITE = [" ", "\t", "\n", "\r", "\r\n", " ", " ", "　", "\u0085", "\u001c", "\u001f"]
texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=60)


@settings(max_examples=300, deadline=None)
@given(texts)
def test_canonical_form_is_idempotent_and_single_spaced(t):
    c = TX.canonicalize(t)
    assert TX.canonicalize(c) == c
    assert c == c.strip() and "  " not in c
    assert not any(ch.isspace() and ch != " " for ch in c)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="abcxyzßΣσéE", min_size=1, max_size=5), min_size=1, max_size=6), st.data())
def test_white_space_kind_and_case_do_not_change_the_id(words, data):
    seps = [data.draw(st.sampled_from(WHITE)) for _ in words]
    plain = " ".join(words)
    varied = data.draw(st.sampled_from(WHITE)) + "".join(w.upper() + s for w, s in zip(words, seps))
    key = bytes(range(16))
    assert TX.content_digest(plain, key) == TX.content_digest(varied, key)


def test_results_ignore_partitioning(spark, sf_small):
    def run(parts):
        subs = G.with_content_ids(G.distinct_submissions(read_table(spark, sf_small, "text_inputs").repartition(parts)), bytes(range(32)))
        corpus = read_table(spark, sf_small, "corpus_rows").repartition(parts)
        tasks = read_table(spark, sf_small, "embed_tasks").repartition(parts)
        log = read_table(spark, sf_small, "task_transitions").repartition(parts)
        return (
            sorted(map(tuple, G.ingest(subs, corpus, dt.datetime(2026, 9, 8))[0].collect())),
            sorted(map(tuple, TK.rebuild_state(tasks, log)[0].collect()), key=repr),
            sorted(map(tuple, TK.children(tasks).collect())),
            sorted(map(tuple, TK.backlog(tasks).collect())),
            sorted(map(tuple, TK.worker_throughput(log).collect()), key=repr),
            sorted(map(tuple, TK.log_checks(log, tasks).select("seq", "verdict").collect())),
        )

    assert run(1) == run(7)
