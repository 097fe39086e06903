"""Stages of the corpus pipeline on small texts made up for the test."""

from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, texts):
    return spark.createDataFrame([(k, text, "en", "a", len(text)) for k, text in texts], SCHEMA)


def _text(name, changed=0):
    return " ".join(f"{name}{k}" if k >= changed else f"changed{k}" for k in range(100))


def test_near_copies_from_four_fifths_on(spark):
    docs = _docs(spark, [(1, _text("a")), (2, _text("a", changed=6)), (3, _text("b"))])  # 90 of 102 shingles
    docs = docs.union(_docs(spark, [(4, _text("b", changed=9))]))  # 87 of 105, 0.83
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [1, 3]


def test_rows_with_missing_and_repeated_ids(spark):
    texts = [(7, _text("a")), (7, _text("a")), (7, _text("b")), (3, _text("c")), (9, _text("c")), (9, _text("d")),
             (None, _text("e")), (None, _text("a"))]
    docs = _docs(spark, texts)
    left = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    want = [(7, _text("a")), (7, _text("b")), (3, _text("c")), (9, _text("d")), (None, _text("e"))]
    assert Counter(left) == Counter(want)
    mixed = Counter((r.doc_id, r.text) for r in corpus_pipeline.mix(spark, docs, "").collect())
    assert mixed == Counter(texts)  # one source keeps its size
