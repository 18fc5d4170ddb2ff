"""Packing as an exact round trip: pieces tile the documents' ids, and sequences have no gaps."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from rivalry.llm.packing import OpenWindows, pack_documents
from tests.llm.conftest import prose


def test_pieces_tile_documents_and_sequences(corpus, tokenizer_dir):
    rng = random.Random(4)
    file = f"{tokenizer_dir}/word_bpe_49k.json"
    texts = [None, "", " \n", "Ünï\u00a0code \u2003 \x85 \U0001f600\x00 don't  stop\n\n1234 <s></s> [UNK]", prose(rng, 30_000)]
    texts += [prose(rng, rng.randrange(1, 900)) for _ in range(120)]
    rows = corpus([*enumerate(texts), (None, "no id")])
    got = pack_documents(rows, file).collect()
    tokenizer = Tokenizer.from_file(file)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert set(by_doc) == {*range(len(texts)), None}
    for doc_id, pieces in by_doc.items():
        text = "no id" if doc_id is None else texts[doc_id] or ""
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in sorted(pieces, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 4096


def test_tightest_window_is_chosen():
    rng, tree, rooms = random.Random(5), OpenWindows(64), []
    for window in range(3000):
        need = rng.randrange(1, 65)
        fits = [r for r in rooms if r >= need]
        found = tree.take(need)
        assert (found and found[1]) == (min(fits) if fits else None)
        if found:
            rooms.remove(found[1])
        if rng.random() < 0.6:
            room = rng.randrange(1, 65)
            tree.put(window, room)
            rooms.append(room)


def test_empty_table(corpus, tokenizer_dir):
    assert pack_documents(corpus([]), f"{tokenizer_dir}/word_bpe_49k.json").count() == 0
