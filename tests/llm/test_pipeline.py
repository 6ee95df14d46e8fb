"""The corpus stages on a few made-up documents with one reason each to change."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(10_000)}" for _ in range(n))


def test_stages_drop_what_they_should(spark, scratch):
    shared, leaked = prose(90, 60), prose(91, 20)
    texts = {
        1: prose(1, 120),                               # stays as it is
        2: prose(2, 150),                               # its row comes twice
        3: prose(3, 200), 4: prose(3, 200) + " more",   # near copies
        5: f"{prose(5, 80)} {shared}", 6: f"{shared} {prose(6, 80)}",
        7: f"{prose(7, 90)} {leaked}",
        8: "again and " * 60, 9: "short", 10: "", 11: None,
    }
    rows = [(i, t, "en", None, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows + rows[1:2], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leaked), (2, None)], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        columns = docs.columns
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert docs.columns == columns
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[1, 2, 2, 3, 4, 5, 6, 7], [1, 2, 3, 5, 6, 7], [1, 2, 3, 5, 6, 7], [1, 2, 3, 5, 6]]
    out = {r.doc_id: r.text.split() for r in docs.collect()}
    assert all(out[i] == texts[i].split() for i in (1, 2, 3))
    assert (out[5], out[6]) == (prose(5, 80).split(), prose(6, 80).split())


def test_stages_take_no_documents(spark, scratch):
    spark.createDataFrame([(1, "a b")], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).count() == 0
