"""Byte-pair encoding against the library that reads the same model file."""

from __future__ import annotations

import os
import pickle
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from sentimap.llm.piece_tokens import PieceTokenizer, encoded

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def tokenizer():
    return pickle.loads(pickle.dumps(PieceTokenizer(MODEL)))


def made_up_texts(library, count):
    draw = random.Random(4)
    pieces = [library.id_to_piece(i) for i in range(3, 32000)]
    letters = [*"aàbcdeeeéfghiｱ한字日мир  \n\t\x00.,-/́\U0001f600▁", " " * 20]
    for n in range(count):
        yield "".join(draw.choices(pieces if n % 2 else letters, k=draw.randint(0, 9)))


def test_ids_and_decoded_texts_equal_the_library(library, tokenizer):
    texts = [*made_up_texts(library, 4000), "", " ", "<s> a</s>", "x" * 30_000, "\U0001f600" * 500]
    ids = list(tokenizer.encode_all(texts))
    assert ids == library.encode(texts)
    assert [tokenizer.decode(i) for i in ids] == [library.decode(i) for i in ids] == [t.replace("▁", " ") for t in texts]


def test_decoding_takes_any_ids(library, tokenizer):
    draw = random.Random(5)
    for _ in range(2000):
        ids = [draw.choice((0, draw.randrange(3, 259), draw.randrange(259, 32000))) for _ in range(draw.randint(0, 6))]
        assert tokenizer.decode(ids) == library.decode(ids)


def test_forgotten_chunks_and_pairs_change_nothing(library, monkeypatch):
    monkeypatch.setattr("sentimap.llm.piece_tokens._CHUNKS_KEPT", 5)
    monkeypatch.setattr("sentimap.llm.piece_tokens._PAIRS_KEPT", 5)
    monkeypatch.setattr("sentimap.llm.piece_tokens._AT_ONCE", 50)
    texts = list(made_up_texts(library, 500))
    assert list(PieceTokenizer(MODEL).encode_all(texts)) == library.encode(texts)


def test_columns_with_null_and_repeated_rows(spark, library, tokenizer):
    rows = [(None, "clash"), ("", "clash"), ("two words", None), ("two words", None)]
    docs = spark.createDataFrame(rows, "text string, ids string")
    sent = spark.sparkContext.broadcast(tokenizer)
    got = [tuple(r.found) for r in docs.select("*", encoded(sent, F.col("text")).alias("found")).collect()]
    two = (library.encode("two words"), "two words")
    assert got == [([], ""), ([], ""), two, two]
    assert docs.limit(0).select(encoded(sent, F.col("text"))).collect() == []
