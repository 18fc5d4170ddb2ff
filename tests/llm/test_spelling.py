"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

from rivalry.llm.spelling import count_words, group_variants, near_words, signatures, spelling_variants

#: Made-up words: stems with letters replaced, dropped, doubled and swapped.
STEMS = ["analyse", "colourful", "çaçaéèüß", "banana-na".replace("-", ""), "aaaaaaa", "travelling"]


def variants(seed: int, n: int) -> list[str]:
    r, out = random.Random(seed), set()
    while len(out) < n:
        word = list(r.choice(STEMS))
        for _ in range(r.randint(0, 2)):
            at = r.randrange(len(word))
            word[at : at + 1] = r.choice([[], [r.choice("abnlü")], [word[at], r.choice("abnlü")], word[at : at + 2][::-1]])
        if word:
            out.add("".join(word))
    return sorted(out)


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_words_one_letter_apart_share_a_signature():
    words = variants(1, 400)
    number, signature = signatures(words)
    own = [set(signature[number == i].tolist()) for i in range(len(words))]
    for i, a in enumerate(words):
        for j in range(i):
            if one_apart(a, words[j]):
                assert own[i] & own[j], (a, words[j])


def test_groups_match_brute_force(spark):
    r = random.Random(2)
    n = {w: r.choice([2, 3, 20, 30, 300, 300, 4000]) for w in variants(3, 300)}
    df = spark.createDataFrame(list(n.items()), "word string, n long")
    near = {w: {v for v in n if one_apart(v, w)} for w in n}
    assert {(x.word, x.other, x.other_n) for x in near_words(df).collect()} == {(w, v, n[v]) for w in n for v in near[w]}

    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    got = {x.word: x for x in group_variants(df).collect()}
    assert set(got) == set(n) and any(form[v] for v in form.values() if v)
    for w, x in got.items():
        root = w
        while form[root]:
            root = form[root]
        assert (x.n, x.n_near, x.form, x.form_n, x.root) == (n[w], len(near[w]), form[w], n.get(form[w]), root)


def test_counts_with_nulls_repeats_and_other_columns(spark):
    text = "The quick-brown Fox, ÉTÉ été " * 40 + "x" * 100_000
    rows = [(text, "a"), (text, "b"), (None, "c"), ("the fox", None), ("", "d"), ("漢字 1234", "e")]
    exp = Counter()
    for given, _ in rows:
        exp.update("".join(c.lower() if c.isascii() else c for c in run) for run in re.findall("[A-Za-zÀ-ÿ]+", given or ""))
    docs = spark.createDataFrame(rows, "text string, word string")
    assert {x.word: x.n for x in count_words(docs).collect()} == dict(exp)
    got = {x.word: x.n for x in spelling_variants(docs, min_letters=5, min_count=80).collect()}
    assert got == {w: n for w, n in exp.items() if len(w) >= 5 and n >= 80} != {}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
