"""Quality measures against plain Python, and removal of lines that many documents of a host share."""

from __future__ import annotations

import random
import re

from rivalry.llm.quality import judge_documents
from tests.llm.conftest import prose


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def test_measures_equal_plain_python(corpus):
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "a b c a b c a b", "#é* ü\u00a0x\u2003y\x1cz\x85 $\n\n a \n a \na", "x " * 60, "one\r\none\r\ntwo"]
    texts += [prose(rng, 70) + "\n" + prose(rng, 3) for _ in range(5)] + ["a\x00b \U0001f600 \u2028 c"]
    rows = [*enumerate(texts), (0, None), (3, texts[3]), (None, "no id")]
    got = sorted(judge_documents(corpus(rows)).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert len(got) == len(rows)
    for r in got:
        expected = measures("no id" if r.doc_id is None else texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (r.base_failed and r.kept)


def test_lines_shared_on_a_host_deplete_documents(corpus):
    rng = random.Random(2)
    menu = prose(rng, 60)
    rows = [(i, f"{menu.upper() if i % 2 else menu}\n{prose(rng, 50)}", "a") for i in range(8)]  # menu is most of each text
    rows += [(100 + i, f"{menu}\n{prose(rng, 50)}", "b") for i in range(2)]  # too few documents on this host
    rows += [(200 + i, f"{menu}\n{prose(rng, 90)}", "a") for i in range(2)]  # enough is left
    copied = prose(rng, 80)
    rows += [(300 + i, copied, "a") for i in range(9)]  # copies of one text are one text
    got = {r.doc_id: r for r in judge_documents(corpus(rows), base_docs=3).collect()}
    assert [got[i].kept for i in range(8)] == [False] * 8
    assert all(got[i].kept for i in got if i >= 100)
    assert got[0].n_boilerplate_words == 60 and got[100].n_boilerplate_words == 0


def test_shared_lines_leave_the_text(corpus):
    rng = random.Random(4)
    bodies = [prose(rng, 60) for _ in range(6)]
    rows = [(i, f"Home  About\n{b}\n\nhome about\nown line {i}\nContact", "a") for i, b in enumerate(bodies)]
    rows += [(10, f"Home About\n{bodies[0]}", "b"), (11, None, "a"), (0, rows[0][1], "a")]
    got = [(r.doc_id, r.text) for r in judge_documents(corpus(rows), base_docs=3).collect()]
    expected = [(i, f"{b}\n\nown line {i}") for i, b in enumerate(bodies)]
    assert sorted(got, key=str) == sorted([*expected, expected[0], (10, rows[6][1]), (11, None)], key=str)


def test_a_document_under_two_sources_loses_each_hosts_lines_once(corpus):
    rng = random.Random(5)
    menu = prose(rng, 30)
    rows = [(i, f"{menu}\n{prose(rng, 60)}", host) for host in "ab" for i in range(6)]
    rows += [(50, rows[0][1], "a"), (50, rows[0][1], "b")]
    got = [r for r in judge_documents(corpus(rows), base_docs=3).collect() if r.doc_id == 50]
    assert [(r.n_boilerplate_words, r.kept) for r in got] == [(30, True)] * 2


def test_very_long_text(corpus):
    rng = random.Random(6)
    text = "\n".join(prose(rng, 12) for _ in range(20_000))
    (got,) = judge_documents(corpus([(1, text)])).collect()
    assert (got.n_words, got.text) == (240_000, text)


def test_empty_table(corpus):
    assert judge_documents(corpus([])).count() == 0
