"""Licence texts and notices found by the digest of their canonical form.

Case, punctuation, copyright lines, white space and equivalent spellings do
not change what a licence says, so they are removed before a text is hashed.
A document's whole text and each of its lines are looked up among the digests
of known licences with a hash join.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.llm.common import read_table, row_key

#: Short notices that name a licence instead of quoting it.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0-or-later",
     'This program is free software; you can redistribute it and/or modify it under the terms of the GNU General '
     'Public License as published by the Free Software Foundation; either version 2 of the License, or (at your '
     'option) any later version.'),
    ("GPL-3.0-or-later",
     'This program is free software: you can redistribute it and/or modify it under the terms of the GNU General '
     'Public License as published by the Free Software Foundation; either version 3 of the License, or (at your '
     'option) any later version.'),
    ("LGPL-2.1-or-later",
     'This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser '
     'General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at '
     'your option) any later version.'),
    ("LGPL-3.0-or-later",
     'This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser '
     'General Public License as published by the Free Software Foundation; either version 3 of the License, or (at '
     'your option) any later version.'),
    ("Apache-2.0",
     'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
     'with the License.'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0",
     'This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was '
     'not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.'),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
)
#: What follows is advice on using the licence, which many copies leave out.
END = "END OF TERMS AND CONDITIONS"
#: Spellings that licence matching treats as equal.
SPELLINGS = (
    ("licence", "license"), ("sub-license", "sublicense"), ("non-commercial", "noncommercial"),
    ("acknowledgement", "acknowledgment"), ("organisation", "organization"), ("merchantibility", "merchantability"),
    ("favour", "favor"), ("fulfill", "fulfil"), ("judgement", "judgment"), ("copyright holder", "copyright owner"),
    ("per cent", "percent"), ("https://", "http://"),
)


def canonical(text: Column) -> Column:
    """A licence text without what may differ between copies; line breaks stay."""
    text = F.lower(text)
    text = F.regexp_replace(text, r"(?m)^[ \t]*(?:copyright\b(?! (?:holder|owner|notice|law))|\(c\)|©|all rights reserved).*$", "")
    for other, usual in SPELLINGS:
        text = F.replace(text, F.lit(other), F.lit(usual))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def _digest(text: Column) -> Column:
    return F.md5(F.trim(F.regexp_replace(text, r"\s+", " ")))


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence, text`` of the notices above and of the licence files next to this module.

    A file is named by its licence; what follows an underscore tells wordings
    of one licence apart.  Texts with advice after their terms are also known
    without it, with or without the line that ends the terms.
    """
    known = list(NOTICES)
    for file in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        licence, text = file.stem.split("_")[0], file.read_text("utf-8")
        terms, end, _ = text.partition(END)
        known += [(licence, part) for part in dict.fromkeys((text, terms + end, terms))]
    return spark.createDataFrame(known, "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``key, doc_id, licence, whole_text, lines``: known licences in each document.

    ``whole_text`` tells that the text is nothing but the licence; ``lines``
    counts the lines that equal its text or notice.  ``known`` holds
    ``licence`` and ``text``.  Documents without a licence, and null or empty
    texts, give no row; repeated rows share one key and count together.
    """
    digests = known.select("licence", _digest(canonical(F.col("text"))).alias("digest")).distinct()
    texts = docs.select(row_key("doc_id", "text").alias("key"), "doc_id", canonical(F.col("text")).alias("text"))
    units = texts.select(
        "key", "doc_id", F.posexplode_outer(F.concat(F.array("text"), F.split("text", "\n"))).alias("unit", "part")
    ).where(F.trim("part") != "")
    found = units.select("key", "doc_id", "unit", _digest(F.col("part")).alias("digest")).join(digests, "digest")
    return found.groupBy("key", "doc_id", "licence").agg(
        F.max(F.col("unit") == 0).alias("whole_text"), F.count_if(F.col("unit") > 0).alias("lines")
    )


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted by the documents of the corpus."""
    return find_licences(read_table(spark, tables_dir, "documents"), known_licences(spark)).drop("key")
