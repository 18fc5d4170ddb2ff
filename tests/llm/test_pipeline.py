"""The whole pipeline over a small made-up corpus with one case for each stage."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import prose
from tests.llm.test_toxicity import documents


def broken(text: str, width: int) -> str:
    """A text with a line break after every ``width`` words: other lines, but the same words."""
    words = text.split()
    return "\n".join(" ".join(words[i : i + width]) for i in range(0, len(words), width))


def test_each_stage_takes_effect(spark, tmp_path, tokenizer_dir):
    rng = random.Random(13)
    labelled = documents(rng, 0, 300)
    passage, twin = prose(rng, 60), prose(rng, 120)
    rows = [(i, t) for i, t, _ in labelled] + [
        (1001, f"{prose(rng, 30)}\n{passage}"), (1002, broken(twin, 9)), (1003, broken(twin, 14)), (1004, None), (1005, ""),
        (1006, f"a line that is repeated\n{prose(rng, 50)}"), (1007, f"a line that is repeated\n{prose(rng, 50)}"),
    ]
    full = [(i, t, "en", "s", None if t is None else len(t)) for i, t in rows]
    tables = {
        "documents": spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, 1, t) for i, _, t in labelled], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, passage)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    docs, left = tables["documents"], []
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, str(tmp_path)))
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    toxic = {i for i, _, t in labelled if t}
    assert len(left[0] & toxic) <= 4 and len({i for i, _, t in labelled if not t} - left[0]) <= 4
    assert left[1] == left[0]
    assert not {1002, 1003} <= left[2] and {1006, 1007} <= left[2]
    assert left[2] - left[3] == {1001}
    assert left[4] == left[3]
