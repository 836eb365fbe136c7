"""Piece encoding gives the library's ids for any text, and the text back."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from citylens.llm.pieces import KNOWN_LENGTH, Pieces, encode_texts, model_path

#: Made-up texts: control names, spaces of all kinds, characters without a piece, words that know no end.
ODD = ["", " ", "   ", "▁", "a ▁ b", "<s></s><0x0A>", "tab\t\nline\r\n", "日本語のテキスト", "😀🏳️‍🌈 é é", "a\x00b",
       "x" * 100_000, "ab" * KNOWN_LENGTH, "1234567890 -- ((())) ...", " padded "]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=model_path())


def test_every_text_has_the_ids_of_the_library(spark, library):
    rng = random.Random(7)
    texts = ODD + ["".join(rng.choices("abcdefgh  ▁\n.,<>0é日😀", k=rng.randint(1, 90))) for _ in range(3000)]
    rows = [(n, text, "own", 0) for n, text in enumerate([*texts, texts[-1], None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, row int")
    got = {r["doc_id"]: r for r in encode_texts(docs, model_path()).collect()}
    for doc_id, text, *_ in rows:
        right = library.encode(text or "", add_eos=True)
        assert got[doc_id]["ids"] == right, repr(text)[:80]
        assert got[doc_id]["decoded"] == library.decode(right)
    assert len(got) == len(rows)


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), model_path()).collect() == []


def test_words_forgotten_by_a_worker_are_encoded_again(library, monkeypatch):
    monkeypatch.setattr("citylens.llm.pieces.KNOWN_WORDS", 2)
    pieces = Pieces(model_path())
    for text in ("one two three", "four two one", "one"):
        assert list(memoryview(pieces.encode([text])[0]).cast("i")) == library.encode(text, add_eos=True)
