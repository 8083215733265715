from corpus_pipeline import STAGES


def test_all_stages_on_rows_without_or_with_repeated_keys(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    # Made-up texts and addresses.
    added = [(None, "write to first@example.com for more about the old mill"), (-5, "the second mill is at second@example.com by the river"), (-5, "third@example.com has the keys to a third and smaller mill"), (None, None), (-6, "")]
    rows = [(key, text, "en", "made up", len(text or "")) for key, text in added]
    docs = docs.unionByName(spark.createDataFrame(rows, docs.schema))
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, sf_tiny)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        docs = spark.createDataFrame(docs.collect(), docs.schema)
    kept = {r["text"] for r in docs.where("source = 'made up'").collect()}
    assert kept == {text and text.replace("first@example.com", "[email]").replace("second@example.com", "[email]").replace("third@example.com", "[email]") for _, text in added}
    assert docs.where("text like '%@example.com%'").isEmpty()
    pieces = STAGES[-1][1](spark, docs, sf_tiny)
    assert pieces.count() == docs.count() and pieces.where("not restored").isEmpty()
