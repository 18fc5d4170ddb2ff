"""Token alignment against a plain comparison of both libraries' tokens."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from rivalry.llm.alignment import align_documents
from rivalry.llm.perfect_hash import PerfectHash
from tests.llm.test_bpe import texts


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def test_perfect_hash_is_minimal_and_knows_its_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 20_000, dtype=np.uint64))
    table = PerfectHash(np.r_[keys, keys[:5]])
    assert sorted(table(keys).tolist()) == list(range(len(keys))) and len(table) == len(keys)
    assert (table(keys + np.uint64(1))[~np.isin(keys + np.uint64(1), keys)] == -1).all()
    assert len(PerfectHash(np.zeros(0, np.uint64))) == 0


def plain(text: str | None, a, b, ends_of) -> list[tuple[list[int], list[int]]]:
    """Groups of one text by stepping through both token lists."""
    if not text or "▁" in text:
        return []
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    ends = [list(np.cumsum([len(ends_of[k][i]) for i in ids[k]])) for k in (0, 1)]
    groups, at = [], (0, 0)
    for end in sorted(set(ends[0]) & set(ends[1])):
        to = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append((ids[0][at[0] : to[0]], ids[1][at[1] : to[1]]))
        at = to
    return groups


def test_alignment_matches_plain_version(spark, files):
    import sentencepiece
    from tokenizers import Tokenizer

    from rivalry.llm.bpe import ByteVocabulary, PieceVocabulary

    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    ends_of = ByteVocabulary(files[0]).bytes, PieceVocabulary(files[1]).bytes
    given = [None, "a▁b", "the same words again", "the same words again", *texts()[:400]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(given)], "doc_id long, text string, n_a int")
    groups = [plain(t, a, b, ends_of) for t in given]
    counts = Counter((x[-1], y[-1]) for g in groups for x, y in g)
    highest = Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    got = {r.doc_id: r for r in align_documents(docs.repartition(5), *files).collect()}
    assert len(got) == len(given)
    for i, g in enumerate(groups):
        r, links = got[i], [(x[-1], y[-1]) for x, y in g]
        assert r.groups == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g)
        assert (r.n_a, r.n_b) == (sum(len(x) for x, _ in g), sum(len(y) for _, y in g))
        assert (r.n_links, r.count_sum) == (len(g), sum(counts[k] for k in links))
        assert r.n_best == sum(counts[k] == highest[k[1]] for k in links)


def test_no_documents(spark, files):
    assert align_documents(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
