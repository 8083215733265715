import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpusflow.llm import host_rules, quality, toxicity
from corpusflow.llm.lexicon_automaton import LexiconAutomaton


@pytest.mark.parametrize("job,label,floor", [(quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, sf_small, job, label, floor):
    scores = job(spark, sf_small)
    labels = spark.read.parquet(f"{sf_small}/labels.parquet").select("doc_id", label)
    rows = scores.join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r["predicted"] == r[label] for r in rows]) >= floor
    assert scores.count() == spark.read.parquet(f"{sf_small}/documents.parquet").count()


def test_lexicon_forgives_one_letter():
    # Made-up lexicon for the test.
    lexicon = LexiconAutomaton({"grumble": 2.0, "fie": 1.0}, min_fuzzy_length=5)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a):
            old, row = row, [i + 1] + [0] * len(b)
            for j, y in enumerate(b):
                row[j + 1] = min(old[j + 1] + 1, row[j] + 1, old[j] + (x != y))
        return row[-1]

    words = ["grumble", "grumbles", "grumbl", "grumbe", "gruumble", "xrumble", "grumbxe", "grmbl", "rumble", "fie", "fies", "fee", "mumble", "gr*mble", "grumbleé"]
    _, exact, near, _ = lexicon.match(" ".join(words))
    for word, e, n in zip(words, exact, near):
        begins = 2.0 if word.startswith("grumble") else 1.0 if word.startswith("fie") else 0.0
        assert (e, n) == (begins, 2.0 if not begins and distance(word, "grumble") <= 1 else 0.0), word


def test_quotation_counts_less_than_abuse():
    lexicon = LexiconAutomaton({"grumble": 2.0}, min_fuzzy_length=5)
    quoted, _ = toxicity.mention_weights('they said "you grumble" to them', lexicon)
    plain, _ = toxicity.mention_weights("you grumble", lexicon)
    many, _ = toxicity.mention_weights("you grumble, grumble!", lexicon)
    assert quoted < plain < many / 2


def test_odd_rows_get_scores_and_keep_columns(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (2, "", "b"), (3, "word", "c")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(3, 1), (2, None), (9, 0)], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert toxicity.drop_toxic(docs.limit(0), labels.limit(0)).count() == 0
    rows = quality.with_statistics(docs)
    model = quality.fit(rows.withColumn("label", F.lit(1)).limit(0))
    assert all(0 <= r["score"] <= 1 for r in quality.with_score(rows, model).collect())


def test_a_full_lexicon_keeps_the_most_frequent_terms_and_warns(spark):
    # Made-up terms.
    rows = [(f"grumble {'mutter' if i % 2 else ''}", 1) for i in range(20)] + [("a pleasant walk", 0)] * 20
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    assert set(toxicity.learn_terms(labelled)) == {"grumble", "mutter"}
    with pytest.warns(UserWarning, match="only the 1 most"):
        assert set(toxicity.learn_terms(labelled, max_terms=1)) == {"grumble"}


def plain_rule_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_rule_counts_equal_a_plain_count(spark, sf_small):
    rng = random.Random(3)
    parts = ["a", "b", "é", "𝒳#", "<|>", " ", " ", "  ", "\t", "\n", "\r\n", "\x0b", "\x85", "\u00a0", "\u3000", "\0"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(400)]
    texts += [None, "", "\n", "a " * 50_000, "x" * 200_000, "$5 & more\n" * 3000]
    made = spark.createDataFrame([(-i, t) for i, t in enumerate(texts, 1)], "doc_id long, text string")
    docs = made.unionByName(spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text"))
    got = {r["doc_id"]: tuple(r)[1:] for r in host_rules.rule_counts(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert got == {r["doc_id"]: plain_rule_counts(r["text"]) for r in docs.collect()}


def test_rule_counts_and_host_verdicts(spark):
    texts = [None, "", " \n ", "a b c a b c", "a a a a", "x #1 $2\n\nx #1 $2\nx", "é é 𝒳", "one two three four one two three"]
    docs = spark.createDataFrame([(i, t, None if i % 2 else "host") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = [tuple(r) for r in host_rules.rule_counts(docs).orderBy("doc_id").select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()]
    assert got == [(0, 0, 0, 0, 0)] * 3 + [(6, 6, 0, 0, 6), (4, 4, 0, 0, 4), (7, 11, 4, 1, 7), (3, 3, 0, 0, 0), (7, 26, 0, 0, 6)]
    failed = docs.withColumn("failed", F.col("source").isNotNull())
    hosts = {r["host"]: r for r in host_rules.host_verdicts(failed, "source", "failed").collect()}
    assert hosts[None]["host_failure_rate"] < 0.5 < hosts["host"]["host_failure_rate"]
    assert host_rules.host_verdicts(failed.limit(0), "source", "failed").count() == 0


def test_passing_documents_of_a_mostly_failing_host_are_rejected(spark, tmp_path):
    good, bad = " ".join(f"w{i}" for i in range(60)), "too short"
    failing = {"bad": 14, "mixed": 6, "good": 1, "fine": 0}
    rows = [(20 * h + i, host, bad if i < n else good) for h, (host, n) in enumerate(failing.items()) for i in range(20)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    kept = {r["doc_id"] for r in host_rules.quality_rules(spark, str(tmp_path)).where("kept").collect()}
    assert kept == {key for key, host, text in rows if text == good and host != "bad"}
