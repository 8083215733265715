import hashlib
import re

import numpy as np

from corpusflow.llm.personal_data import personal_data_report, redact, with_personal_data

BASE = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def brute(text):
    out = {}
    for kind, pattern in BASE.items():
        spans = []
        for m in pattern.finditer(text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            keep = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }[kind]
            if keep:
                spans.append((m.start(), m.end()))
        out[kind] = spans
    return out


# Made-up addresses and numbers; none belongs to a person.
TEXTS = [
    None,
    "",
    "a@b.c_d@e.f x@y a..b@c.d.e- é𝒳 q@r.st",
    "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.4 1.2.3 9.9.9.9",
    "4111 1111 1111 1111, 4111-1111-1111-1112 41111111111111110 4111  1111",
    "+1 (543) 555-9258 4710186410006621 +12345678. +123 ++44 20 7946 0958",
    "x" * 20000 + "@" + "1" * 20000 + " a@b.co",
    " ".join(f"u{i}@m.example.com" for i in range(700)),
]


def test_fixed_spans_equal_brute_force(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for r in with_personal_data(rows).collect():
        want = brute(TEXTS[r["doc_id"]])
        assert {k: [(m["start"], m["end"]) for m in r[k]] for k in want} == want, r["doc_id"]


def test_stored_documents_equal_brute_force(spark, sf_tiny):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").collect()}
    for r in personal_data_report(spark, sf_tiny).collect():
        want = ",".join(f"{k}:{a}:{b}" for k, spans in brute(texts.pop(r["doc_id"])).items() for a, b in spans)
        assert r["base_sha256"] == hashlib.sha256(want.encode()).hexdigest()
        assert r["spans"].startswith(want)
    assert not texts


def test_numbers_like_the_seeds_are_learned_and_redacted(spark):
    # Made-up card numbers: many valid ones, and one with a wrong check digit.
    valid = [n for n in range(4710186410006000, 4710186410006300) if luhn(str(n))][:20]
    rows = [(i, f"pay by {n} now", i) for i, n in enumerate(valid)] + [(50, "pay by 4710186410006622 now", 0), (51, "version 4.0.17 of 2026-05", 1), (52, None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, card int")
    got = {r["doc_id"]: r for r in redact(docs).collect()}
    assert redact(docs).columns == docs.columns and len(got) == len(rows)
    assert got[0]["text"] == "pay by [card] now" and got[0]["card"] == 0
    assert got[50]["text"] == "pay by [learned] now"
    assert got[51]["text"] == "version 4.0.17 of 2026-05" and got[52]["text"] is None
    assert redact(docs.limit(0)).count() == 0


def test_hidden_identifiers_are_found(spark):
    """Most made-up customer numbers fail their check digit or miss a part; their surroundings give them away."""
    rng = np.random.default_rng(6)
    words = ["paid", "sent", "today", "with", "thanks", "to", "all", "of", "you"]
    rows, hidden = [], {}
    for i in range(1500):
        text = " ".join(rng.choice(words, 8)) + " "
        if i % 5 == 0:
            number = str(rng.integers(10**15, 10**16))
            rows.append((i, f"{text}card {number} {text}"))
            if not luhn(number):
                hidden[i] = (len(text) + 5, len(text) + 21)
        elif i % 5 == 1:
            rows.append((i, f"{text}part 2026-17/{i % 7} {text}"))
        else:
            rows.append((i, text))
    found = {r["doc_id"]: [tuple(m) for m in r["learned"]] for r in with_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(hidden) > 200
    assert sum(span in found[i] for i, span in hidden.items()) >= 0.95 * len(hidden)
    assert all(i in hidden or not spans for i, spans in found.items())


def test_rows_need_no_key_of_their_own(spark):
    rows = [(None, "mail a@b.cd please"), (1, "some other text, mail g@h.ij please"), (1, "g@h.ij first"), (1, None)]
    got = sorted(r["text"] or "" for r in redact(spark.createDataFrame(rows, "_name long, text string")).collect())
    assert got == ["", "[email] first", "mail [email] please", "some other text, mail [email] please"]
