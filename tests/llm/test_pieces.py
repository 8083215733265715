import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from corpusflow.llm.pieces import codec, read_model, with_pieces

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def texts():
    rng = random.Random(4)
    letters = lambda n, chars: "".join(rng.choice(chars) for _ in range(n))
    made = [letters(n, "abcdehit ") for n in (1, 40, 3000)] + [letters(5000, "abcdehitnrso"), "a" * 300, "x" + " " * 60 + "y"]
    return made + ["", " ", "  a  b ", "a\tb\n\nc", "𝒳 ÿ", "a\0b", "<s>hi</s> <0x41>", "x​日本語 テスト", "The quick brown fox's tokens, 12345!"]


def test_encoding_equals_the_library_and_decodes_exactly():
    model = read_model()
    library = SentencePieceProcessor(model_proto=model)
    ids = codec(model).encode(texts())
    assert [i.tolist() for i in ids] == [library.encode(t) for t in texts()]
    assert [codec(model).decode(i) for i in ids] == texts()


def test_operator_keeps_columns_and_handles_nulls(spark):
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "a b", "z")], "doc_id long, text string, restored string")
    got = with_pieces(rows, read_model())
    assert got.columns == ["doc_id", "text", "piece_ids", "restored"]
    assert [(r["doc_id"], len(r["piece_ids"]), r["restored"]) for r in got.collect()] == [(1, 0, True), (2, 0, True), (3, 2, True)]
    assert with_pieces(rows.limit(0), read_model()).count() == 0
