"""Encoding against the public libraries, and decoding back to the text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivalry.llm import bpe

#: Made-up signs: letters, joining and odd spaces, digits of several kinds, signs of one to four bytes.
SIGNS = "ab '\n\t é<|>日本 ​　\x1c\x85ñ1²½Ⅷ😀́'sdtre\0"
ODD = ["", " ", "   x  y\n\n z\t", "a" * 500, "ab" * 3000 + " c", "don't I'LL we're", "a<|endoftext|>b <|endoftext|>", "é" * 50,
       " " * 70 + "x", "日本" * 40]


def texts() -> list[str]:
    r = random.Random(5)
    return ODD + ["".join(r.choice(SIGNS) for _ in range(r.randint(0, 50))) for _ in range(1500)]


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_byte_vocabulary_equals_library(folder):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    own = bpe.ByteVocabulary(f"{folder}/byte_bpe_50k.json")
    ids, bounds = own.encode(texts())
    for text, first, end in zip(texts(), bounds, bounds[1:]):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids[first:end].tolist() == expected, text
        assert own.decode(np.array(expected, int)) == library.decode(expected, skip_special_tokens=False) == text


def test_piece_vocabulary_equals_library(folder):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    own = bpe.PieceVocabulary(f"{folder}/piece_bpe_32k.model")
    given = [t for t in texts() if t]
    pieces, order, bounds = bpe.numbered([bpe.cut_text(" " + t) for t in given])
    ids, starts, lengths = own.tokens(pieces)
    for text, first, end in zip(given, bounds, bounds[1:]):
        got = [i for p in order[first:end] for i in ids[starts[p] : starts[p] + lengths[p]].tolist()]
        assert got == library.encode(text), text


def test_encode_and_decode_tables(spark, folder):
    file = f"{folder}/byte_bpe_50k.json"
    long = "word " * 60_000
    rows = [(1, "same text", "x"), (1, "same text", "x"), (2, None, "y"), (None, long, None), (3, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sorted((r.doc_id or 0, r.text) for r in bpe.decode_tokens(bpe.encode_texts(docs, file), file).collect())
    assert got == sorted((d or 0, t or "") for d, t, _ in rows)
    assert bpe.encode_texts(docs.limit(0), file).count() == 0


def test_decoding_shares_a_python_worker_with_digests(spark, folder):
    file = f"{folder}/byte_bpe_50k.json"
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    decoded = bpe.decode_tokens(bpe.encode_texts(docs, file), file)
    digests = decoded.select("doc_id", bpe.ids_digest("ids"), F.sha2("text", 256))
    plan = digests._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("MapInArrow"), plan.count("ArrowEvalPython")) == (1, 1), plan


def test_blocks_hold_every_row_once():
    for limit in (1, 5, 100):
        rows = [i for a, b in bpe.blocks(["", "abc", "", "abcdefgh", "a"], limit) for i in range(a, b)]
        assert rows == list(range(5))
