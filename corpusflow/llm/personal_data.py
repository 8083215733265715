"""Personal data in texts: fixed patterns, and identifiers learned from their surroundings.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers.
These are the seeds of a bootstrap: they vouch for the lexical patterns they
occur in (how the token looks, which word stands before it), patterns vouch for
further tokens, and once no pattern gains trust any more, the trusted ones mark
identifiers that no fixed pattern matches, such as numbers with a typing error.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.documents import read, where_text
from corpusflow.sources import RunFolder

KINDS = ("email", "ip", "card", "phone")
#: Kind of the spans that learned patterns add.
LEARNED = "learned"

# Each search starts only where a match can start, and takes whole runs at once,
# so a long run of letters or digits is read once.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: A word with a digit in it.
_TOKEN = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"

#: A pattern is trusted when this share of its judged tokens is, out of at least so many
#: different ones, and at least this share of all its tokens has been judged.
MIN_CONFIDENCE, MIN_TOKENS, MIN_JUDGED = 0.7, 5, 0.05
#: A token found this often that no fixed pattern matches is taken for public.
COMMON = 50
MIN_TOKEN_LENGTH = 6
_CHUNK = 256


def _running_totals(numbers: Column) -> Column:
    """Sum of the elements up to each one, added up in chunks so that long arrays stay cheap."""
    chunks = F.transform(F.sequence(F.lit(0), F.floor(F.size(numbers) / _CHUNK).cast("int")), lambda c: F.slice(numbers, c * _CHUNK + 1, _CHUNK))
    empty = F.array().cast("array<int>")
    last = lambda totals: F.coalesce(F.try_element_at(totals, F.lit(-1)), F.lit(0))
    add = lambda done, x: F.concat(done, F.array(last(done) + x))
    within = F.transform(chunks, lambda chunk: F.aggregate(chunk, empty, add))
    start = F.struct(F.lit(0).alias("total"), F.array().cast("array<array<int>>").alias("out"))

    def merge(done: Column, chunk: Column) -> Column:
        moved = F.transform(chunk, lambda x: x + done["total"])
        return F.struct((done["total"] + last(chunk)).alias("total"), F.concat(done["out"], F.array(moved)).alias("out"))

    return F.flatten(F.aggregate(within, start, merge)["out"])


def _with_matches(rows: DataFrame, pattern: str, name: str) -> DataFrame:
    """Add all matches of ``pattern`` in ``text``: (``start``, ``end``, ``value``, ``before``).

    ``before`` is the word that ends the text between this match and the last.
    """
    # Every pattern needs a digit or an at sign, which most texts lack.
    values = F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    rows = rows.withColumn("_values", F.coalesce(values, F.array().cast("array<string>")))
    gaps = F.slice(F.split("text", pattern, -1), 1, F.size("_values"))
    rows = rows.withColumn("_gaps", F.when(F.size("_values") > 0, gaps).otherwise(F.array().cast("array<string>")))
    lengths = F.zip_with("_gaps", "_values", lambda gap, value: F.length(gap) + F.length(value))
    rows = rows.withColumn("_lengths", lengths)
    ends = F.when(F.size("_values") > 0, _running_totals(F.col("_lengths"))).otherwise(F.array().cast("array<int>"))
    rows = rows.withColumn("_ends", ends)
    found = F.zip_with(
        F.zip_with("_values", "_ends", lambda value, end: F.struct((end - F.length(value)).alias("start"), end.alias("end"), value.alias("value"))),
        "_gaps",
        lambda m, gap: F.struct(m["start"], m["end"], m["value"], F.lower(F.substring_index(F.rtrim(gap), " ", -1)).alias("before")),
    )
    return rows.withColumn(name, found).drop("_values", "_gaps", "_lengths", "_ends")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right is doubled."""
    figure = lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
    value = lambda i: F.when(i % 2 == 1, figure(i)).otherwise(figure(i) * 2 - F.when(figure(i) > 4, 9).otherwise(0))
    places = F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1)))
    return F.aggregate(places, F.lit(0), lambda total, i: total + F.coalesce(value(i), F.lit(0))) % 10 == 0


def with_fixed_spans(docs: DataFrame) -> DataFrame:
    """Add ``email``, ``ip``, ``card`` and ``phone``: the spans of ``text`` that match each pattern.

    Matches of one kind don't overlap; one that fails its check (byte range,
    number of digits, check digit) is dropped and not tried again in part. A
    null text counts as empty.
    """
    rows = docs.withColumn("text", F.coalesce("text", F.lit("")))
    checks = {
        "email": (_EMAIL, lambda v: F.lit(True)),
        "ip": (_IP, lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": (_CARD, lambda v: F.length(_digits(v)).between(16, 19) & _passes_luhn(_digits(v))),
        "phone": (_PHONE, lambda v: F.length(_digits(v)).between(8, 15)),
    }
    for kind, (pattern, valid) in checks.items():
        rows = _with_matches(rows, pattern, kind)
        rows = rows.withColumn(kind, F.filter(kind, lambda m: valid(m["value"])))
    return rows


def _patterns(token: Column) -> Column:
    """The lexical patterns of a token: its shape, and the word before it with a coarser shape."""
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(token["value"], r"\p{Lu}", "A"), r"\p{Ll}", "a"), "[0-9]", "9")
    coarse = F.regexp_replace(shape, r"(.)\1+", "$1")
    return F.array(F.concat(F.lit("shape "), shape), F.concat(F.lit("before "), token["before"], F.lit(" "), coarse))


def _trusted_patterns(out: RunFolder, tokens: DataFrame) -> DataFrame:
    """Patterns whose tokens are mostly personal data, from (``pattern``, ``value``, ``seed``).

    Trust moves along the graph of patterns and tokens: a seed is worth one, a
    common token nothing, and any other is not judged until a trusted pattern
    has it; then it is worth as much as its best pattern. A pattern is worth the
    average of its judged tokens. Trust is never withdrawn, so this comes to an end.
    """
    edges = tokens.groupBy("pattern", "value").agg(F.max("seed").alias("seed"), F.count("*").alias("n"))
    edges = edges.withColumn("worth", F.when(F.col("seed") > 0, 1.0).when(F.col("n") >= COMMON, 0.0))
    edges = out.write(edges.select("pattern", "value", "worth"), "pattern_tokens")
    trusted, n_trusted, worth = None, 0, edges
    for turn in count(1):
        patterns = worth.groupBy("pattern").agg(F.avg("worth").alias("score"), F.count("worth").alias("judged"), F.count("*").alias("n"))
        found = patterns.where((F.col("score") >= MIN_CONFIDENCE) & (F.col("judged") >= MIN_TOKENS) & (F.col("judged") >= MIN_JUDGED * F.col("n")))
        found = found.select("pattern", "score")
        if trusted is not None:
            found = found.join(trusted, "pattern", "left_anti").union(trusted)
        trusted = out.write(found, f"trusted_{turn}")
        if (n := trusted.count()) == n_trusted:
            return trusted.select("pattern")
        n_trusted = n
        best = edges.where("worth is null").join(trusted, "pattern").groupBy("value").agg(F.max("score").alias("best"))
        worth = edges.join(best, "value", "left").select("pattern", "value", F.coalesce("worth", "best").alias("worth"))


def with_personal_data(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Spans of personal data for each row: ``key``, the four fixed kinds, and ``learned``.

    ``key`` identifies a row; rows that repeat one share their learned spans.
    Spans are (``start``, ``end``) in code points, the end exclusive. Learned
    spans don't overlap fixed ones.
    """
    out = RunFolder(docs.sparkSession, "personal_data")
    rows = _with_matches(with_fixed_spans(docs.select(key, "text")), _TOKEN, "_tokens")
    fixed = F.concat(*KINDS)
    inside = lambda t: F.exists("_fixed", lambda m: (m["start"] < t["end"]) & (t["start"] < m["end"]))
    long_tokens = F.filter("_tokens", lambda t: F.length(t["value"]) >= MIN_TOKEN_LENGTH)
    rows = rows.withColumns({"_fixed": fixed, "_tokens": long_tokens}).withColumn(
        "_tokens",
        F.transform("_tokens", lambda t: F.struct(t["start"], t["end"], t["value"], t["before"], inside(t).cast("double").alias("seed"))),
    )
    spans = {kind: F.transform(kind, lambda m: F.struct(m["start"], m["end"])) for kind in KINDS}
    rows = out.write(rows.select(key, *[spans[k].alias(k) for k in KINDS], "_tokens"), "fixed_spans")

    tokens = rows.select(key, F.explode("_tokens").alias("t"))
    tokens = tokens.select(key, "t.*", F.explode(_patterns(F.col("t"))).alias("pattern"))
    trusted = _trusted_patterns(out, tokens.select("pattern", "value", "seed"))
    learned = tokens.where("seed = 0").join(trusted, "pattern", "left_semi")
    learned = learned.groupBy(key).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias(LEARNED))
    none = F.array().cast("array<struct<start:int,end:int>>")
    return rows.drop("_tokens").join(learned, key, "left").withColumn(LEARNED, F.coalesce(LEARNED, none))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, such as ``[email]``.

    Where spans overlap, the first one (and of equal starts the longest) names
    the whole covered stretch. All rows and columns stay; texts without personal
    data, nulls included, are unchanged. Spans are looked up by a hash of the
    text, so rows need no key and may repeat one.
    """
    return where_text(docs, _redacted)


def _redacted(docs: DataFrame) -> DataFrame:
    docs = docs.withColumn("_name", F.struct(F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2")))
    spans = with_personal_data(docs, "_name").dropDuplicates(["_name"])
    named = lambda kind: F.transform(kind, lambda m: F.struct(m["start"], (-m["end"]).alias("end"), F.lit(kind).alias("kind")))
    labelled = [named(kind) for kind in (*KINDS, LEARNED)]
    spans = spans.select("_name", F.sort_array(F.concat(*labelled)).alias("_spans")).where(F.size("_spans") > 0)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, m: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, m["start"] - done["at"])
        added = F.when(m["start"] >= done["at"], F.concat(done["parts"], F.array(gap, F.concat(F.lit("["), m["kind"], F.lit("]")))))
        return F.struct(F.greatest(done["at"], -m["end"]).alias("at"), added.otherwise(done["parts"]).alias("parts"))

    joined = docs.join(spans, "_name", "left").withColumn("_done", F.when(F.col("_spans").isNotNull(), F.aggregate("_spans", start, step)))
    rest = F.substring(F.col("text"), F.col("_done.at") + 1, F.length("text"))
    return joined.withColumn("text", F.when(F.col("_done").isNotNull(), F.concat(F.array_join("_done.parts", ""), rest)).otherwise(F.col("text")))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    rows = with_personal_data(read(spark, tables_dir, "documents"))
    listed = lambda k: F.transform(F.sort_array(k), lambda m: F.concat_ws(":", F.lit(k), m["start"], m["end"]))
    base = F.array_join(F.concat(*[listed(k) for k in KINDS]), ",")
    return rows.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(base, 256).alias("base_sha256"),
        F.array_join(F.concat(*[listed(k) for k in (*KINDS, LEARNED)]), ",").alias("spans"),
    )
