"""Line removal against all pairs of lines."""

from __future__ import annotations

import random

from rivalry.llm.lines import FILTER_BITS, WIDTH, _member_filter, drop_repeated_lines
from tests.llm.conftest import prose


def similar(a: str, b: str) -> bool:
    a, b = a.lower(), b.lower()
    if min(len(a), len(b)) < WIDTH:
        return a == b
    x, y = ({t[i : i + WIDTH] for i in range(len(t) - WIDTH + 1)} for t in (a, b))
    return len(x & y) >= 0.8 * len(x | y)


def test_equals_comparison_of_all_lines(corpus):
    rng = random.Random(11)
    lines = [prose(rng, n) for n in (3, 8, 15, 15, 40)] + ["ok", "", "  "]
    texts = []
    for _ in range(30):
        chosen = [rng.choice(lines) for _ in range(3)] + [prose(rng, 12)]
        chosen[0] = chosen[0].upper()
        if len(chosen[1]) > 150:
            chosen[1] = chosen[1][:100] + "!" + chosen[1][101:]
        texts.append("\n".join(chosen))
    places = [(d, k, line) for d, t in enumerate(texts) for k, line in enumerate(t.split("\n"))]
    group = list(range(len(places)))
    for i, (_, _, a) in enumerate(places):
        for j in range(i):
            if a.strip() and places[j][2].strip() and group[i] != group[j] and similar(a, places[j][2]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    expected = {d: "\n".join(line for i, (e, _, line) in enumerate(places) if e == d and group[i] == i) for d in range(len(texts))}
    got = {r.doc_id: r.text for r in drop_repeated_lines(corpus(list(enumerate(texts)))).collect()}
    assert got == expected


def test_odd_rows(corpus):
    docs = corpus([(1, None), (2, ""), (3, "\n\n"), (4, "same line here\nother thing"), (4, "same line here\nother thing"),
                   (None, "same line here"), (5, "same line here\r\nÄÖ"), (6, "äö x\u2028y")])
    got = drop_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_dropped_lines"]
    found = sorted(((r.doc_id or 0, r.text, r.n_dropped_lines) for r in got.collect()), key=str)
    assert (1, None, 0) in found and (2, "", 0) in found and (3, "\n\n", 0) in found
    assert (0, "", 1) in found and found.count((4, "same line here\nother thing", 0)) == 2
    assert drop_repeated_lines(corpus([])).count() == 0


def test_filter_of_lines_takes_one_bit_for_each_slot(spark):
    members = [0, 5, 64, -1, (1 << FILTER_BITS) + 7]
    wanted = _member_filter(spark.createDataFrame([(m,) for m in members], "member long"))
    assert wanted.nbytes == 1 << (FILTER_BITS - 3)
    found = [8 * int(i) + k for i in wanted.nonzero()[0] for k in range(8) if wanted[i] >> k & 1]
    assert found == [0, 5, 7, 64, (1 << FILTER_BITS) - 1]
