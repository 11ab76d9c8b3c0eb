"""The corpus pipeline from documents to packed sequences, on texts made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


def _documents():
    r = random.Random(2)

    def words(letters, n):
        return " ".join("".join(r.choices(letters, k=r.randint(3, 7))) for _ in range(n))

    good = [words("abcdefgh", 60).capitalize() + "." for _ in range(60)]
    bad = ["!!! " + " $$$ ".join(words("XYZ", 60).split()) for _ in range(40)]
    return good, bad


def test_pipeline(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    good, bad = _documents()
    near = good[0].replace(" ", " x ", 1)
    odd = [None, "", good[1], good[1] + "\n", near]
    texts = good + bad + odd
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {p.doc_id for p in pieces}
    # With one source, the mix takes each text at least once. Bad texts go, one of each group of copies stays, and no other good text is lost.
    assert not kept & set(range(60, 100))
    assert kept >= set(range(2, 60)) and len(kept & {0, 104}) == 1 and len(kept & {1, 102, 103}) == 1
    places = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    for (sequence, offset, length), after in zip(places, places[1:]):
        assert after[:2] == (sequence, offset + length) if after[0] == sequence else after[1] == 0
