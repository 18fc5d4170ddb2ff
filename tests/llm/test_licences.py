"""Licence texts are found whatever their case, punctuation, spelling and copyright line."""

from __future__ import annotations

from pathlib import Path

from rivalry.llm import licences
from rivalry.llm.licences import find_licences, known_licences


def test_finds_variants_and_nothing_else(spark, corpus):
    known = known_licences(spark)
    mit = next(r.text for r in known.where("licence = 'MIT'").collect() if len(r.text) > 200)
    variant = "Copyright (c) 1999 Some Person\n" + mit.upper().replace(",", "").replace("LICENSE", "LICENCE")
    rows = [(1, variant), (2, "prose before\nReleased under the MIT Licence\nprose after"), (3, mit[:-40]), (4, None), (5, ""),
            (6, "the MIT license is short"), (7, "Licensed under CC BY 4.0."), (7, "Licensed under CC BY 4.0."), (None, mit)]
    got = sorted(((r.doc_id or 0, r.licence, r.whole_text) for r in find_licences(corpus(rows), known).collect()))
    assert got == [(0, "MIT", True), (1, "MIT", True), (2, "MIT", False), (7, "CC-BY-4.0", True)]
    assert find_licences(corpus([]), known).count() == 0


def test_finds_whole_texts_of_common_licences(spark, corpus):
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0"]
    texts = [(Path(licences.__file__).parent / "licence_texts" / f"{n}.txt").read_text("utf-8") for n in names]
    rows = [*enumerate(texts), (100, texts[0].split("APPENDIX")[0]), (101, texts[1].split("How to Apply")[0])]
    got = {r.doc_id: r.licence for r in find_licences(corpus(rows), known_licences(spark)).where("whole_text").collect()}
    assert got == {**dict(enumerate(names)), 100: "Apache-2.0", 101: "GPL-2.0"}
