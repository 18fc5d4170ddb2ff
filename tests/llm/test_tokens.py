"""Prefix token counts against encoding each prefix anew."""

from __future__ import annotations

import random

import pytest
import sentencepiece

from rivalry.llm.tokens import PrefixCounter, count_tokens, prefix_table, prefixes_within
from tests.llm.conftest import prose

ODD = ["", " ", "  a", "a  b ", "\n", "a\nb\t c", "é\u00a0ü\u2003x", "\U0001f600 \U0001f600", "▁a ▁ b", "<s> </s><unk>", "x" * 300,
       "a\x00b", "日本語 テキスト", "don't  stop 12345", "\ufeffa", "e\u0301", "   ", "a ", "ﬁ ½ Ａ"]


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return f"{tokenizer_dir}/piece_bpe_32k.model"


def test_every_prefix_count_is_exact(model_file):
    counter, model = PrefixCounter(model_file), sentencepiece.SentencePieceProcessor(model_file=model_file)
    for text in [*ODD, prose(random.Random(6), 30)]:
        expected = [len(model.encode(text[:i])) for i in range(len(text) + 1)]
        assert counter.prefix_counts(text).tolist() == expected, repr(text)
        assert counter.count(text) == expected[-1]


def test_counts_and_budget(corpus, model_file):
    rng, model = random.Random(7), sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = [None, *ODD, prose(rng, 20_000), prose(rng, 15)]
    got = count_tokens(corpus([*enumerate(texts), (1, "")]), model_file, budget=10).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(model.encode(text)))
        assert len(model.encode(text[: r.fit_chars])) <= 10
    assert count_tokens(corpus([]), model_file).count() == 0


def test_stored_counts_answer_any_budget(corpus, model_file):
    rng, model = random.Random(8), sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = [None, *ODD, prose(rng, 40), prose(rng, 3000), "  ".join(prose(rng, 9).split())]
    stored = prefix_table(corpus([*enumerate(texts), (1, "")]), model_file)
    budgets = (0, 5, 30)
    got = prefixes_within(stored, budgets).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        text = (texts[r.doc_id] or "").replace("▁", " ")
        ends = [0, *[i for i in range(1, len(text)) if text[i] == " " and text[i - 1] != " "], len(text)]
        assert (r.n_bytes, r.n_tokens) == (len((texts[r.doc_id] or "").encode()), len(model.encode(text)))
        for budget in budgets:
            fitting = []
            for end in ends:
                if len(model.encode(text[:end])) > budget:
                    break
                fitting.append(end)
            assert r[f"fit_chars_{budget}"] == fitting[-1], (text[:50], budget)
    assert prefixes_within(prefix_table(corpus([]), model_file), budgets).count() == 0


def test_stored_counts_hold_every_prefix(corpus, model_file):
    rng, model = random.Random(9), sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = [None, *ODD, prose(rng, 40), "  ".join(prose(rng, 9).split()), "unbelievably " + "antidisestablishment" * 9]
    stored = prefix_table(corpus([*enumerate(texts), (1, "")]), model_file)
    for r in stored.collect():
        text, count = texts[r.doc_id] or "", 0
        assert len(r.added_tokens) == len(text)
        for end in range(1, len(text) + 1):
            count += int.from_bytes(r.added_tokens[end - 1 : end], signed=True)
            assert count == len(model.encode(text[:end])), repr(text[:end])
    budgets = (0, 3, 20)
    for r in prefixes_within(stored, budgets).collect():
        text = texts[r.doc_id] or ""
        counts = [len(model.encode(text[:end])) for end in range(len(text) + 1)]
        for budget in budgets:
            assert r[f"cut_chars_{budget}"] == max(i for i, n in enumerate(counts) if n <= budget), (text[:50], budget)
