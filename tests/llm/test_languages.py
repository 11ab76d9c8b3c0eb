"""Language prediction against a plain version of its code, and on rows made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tonnage.llm.languages import UNKNOWN, fit_languages, fit_trees, with_language

SCHEMA = "doc_id long, text string, lang string, score string, row int"


def _statistics(texts):
    seen = defaultdict(Counter)
    for text in texts:
        data = b"   " + text.lower().encode()
        for i in range(3, len(data)):
            for order in range(4):
                seen[data[i - order : i]][data[i]] += 1
    return seen


def _bits(seen, context, byte):
    """The cost of one byte, from the longest context to the shortest, without bytes known before."""
    known, cost = set(), 0.0
    for start in range(len(context) + 1):
        left = {b: n for b, n in seen.get(context[start:], {}).items() if b not in known}
        total = sum(left.values()) + len(left)
        if byte in left:
            return cost - math.log2(left[byte] / total)
        if left:
            cost -= math.log2(len(left) / total)
            known |= left.keys()
    return cost + math.log2(256 - len(known))


def _model(texts_of):
    names = sorted(texts_of)
    grams = Counter()
    for i, name in enumerate(names):
        for text in texts_of[name]:
            data = b"   " + text.lower().encode()
            grams.update((i, int.from_bytes(data[j : j + 4])) for j in range(len(data) - 3))
    keys = np.array(list(grams), "i8")
    return fit_trees(names, keys[:, 0], keys[:, 1], np.array(list(grams.values()), "i8"))


def test_code_lengths_are_exact():
    r = random.Random(1)
    texts_of = {k: ["".join(r.choices(letters, k=60)) for _ in range(5)] for k, letters in {"x": "abc de", "y": "abÉé f", "z": "漢a"}.items()}
    model = _model(texts_of)
    for text in ("", "a", "abcabc", "ÉaÉ f漢", "qqq\x00", "Bad cafe " * 9, *texts_of["y"]):
        data = b"   " + text.lower().encode()
        want = [sum(_bits(_statistics(texts_of[k]), data[i - 3 : i], data[i]) for i in range(3, len(data))) for k in model.names]
        assert model.code_lengths(text) == pytest.approx(want, rel=1e-5, abs=1e-5)


def test_all_bytes_share_one_probability(monkeypatch):
    monkeypatch.setattr("tonnage.llm.languages.MAX_CELLS", 500)
    model = _model({"x": ["the cat sat on the mat", "that"], "y": ["der hut"]})
    size = int(model.symbols.max()) + 1
    known = np.bincount(model.symbols, minlength=size)
    shares = np.exp2(-model.bits.astype("f8")).reshape(-1, size, 2) * known[:, None]
    assert len(shares) <= 500 // (2 * size) and shares.sum(axis=1) == pytest.approx(1, abs=1e-5)


def test_odd_rows(spark):
    def rows(name, letters, first):
        r = random.Random(name)
        return [(first + i, " ".join("".join(r.choices(letters, k=4)) for _ in range(30)), name, "s", i) for i in range(40)]

    known = rows("aa", "abcdé", 0) + rows("bb", "bcxyz", 100)
    odd = [(200, None, "aa", "", 1), (201, "", "bb", "", 1), (202, "12 + 3 = !", None, "", 1), (203, "abé " * 400_000, None, "", 1), (203, "ZYX", "aa", "", 1), (None, "éda", None, "", 1)]
    docs = spark.createDataFrame(known + odd, SCHEMA)
    model = fit_languages(docs.where("doc_id < 200"), max_texts=20)
    found = with_language(docs, model)
    assert found.columns == ["doc_id", "text", "lang", "row", "lang_pred", "score"]
    got = [(r.doc_id, r.lang, r.lang_pred, r.score) for r in found.collect()]
    assert all(lang == guess and 0.5 < score <= 1 for i, lang, guess, score in got if i is not None and i < 200)
    assert sorted((i or 0, guess) for i, _, guess, _ in got if i is None or i >= 200) == [(0, "aa"), (200, UNKNOWN), (201, UNKNOWN), (202, UNKNOWN), (203, "aa"), (203, "bb")]
    nothing = fit_languages(docs.where("false"))
    assert {(r.lang_pred, r.score) for r in with_language(docs, nothing).collect()} == {(UNKNOWN, 0.0)}
    assert with_language(docs.where("false"), model).count() == 0
