"""The corpus operators against brute-force versions on small made-up rows, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import random
import re
import tracemalloc
import zipfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tonnage.llm import files, repeated_passages
from tonnage.llm.components import components
from tonnage.llm.exact_copies import drop_exact_copies, exact_groups
from tonnage.llm.licences import licence_statements
from tonnage.llm.near_copies import drop_near_copies, near_copy_classes, signatures
from tonnage.llm.nearest import hilbert_keys, nearest_neighbours
from tonnage.llm.packing import packed_pieces
from tonnage.llm.quality import fit, features, fit_quality, keep_good, quality_scores
from tonnage.llm.repeated_passages import _compressed, without_repeats
from tonnage.llm.source_mix import mix_counts, mixed_documents
from tonnage.llm.token_files import TokenFile, read_token_files, write_token_files
from tonnage.llm.tokens import WordEncoder
from tonnage.llm.web_archives import StoredZip, read_archives, write_archives

SCHEMA = "doc_id long, text string, source string, digest string, key int, row int, score double"


def _words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdeé", k=r.randint(2, 7))) for _ in range(n))


def _texts() -> list[str | None]:
    """Made-up texts: plain ones, exact and near copies, a shared passage, and odd ones."""
    plain = [_words(i, 40 + 7 * i) for i in range(12)]
    near = [plain[11].replace(" ", " x ", k) for k in (1, 2, 3)]
    shared = [f"{_words(50 + i, 20)} {plain[3]} {_words(60 + i, 20)}" for i in range(3)]
    odd = [None, "", " \t\n\x0b\x0c\r", "one", "a b c", "a  b\nc", "x" * 3000, "漢字 é é \x00 <|endoftext|> 'tis"]
    return plain + [plain[0], plain[0] + "\n", f" {plain[1]}"] + near + shared + odd


@pytest.fixture(scope="module")
def docs(spark):
    """The texts as documents, with extra columns whose names the operators use inside."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 4}", "d", 1, 2, 0.5) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokenizer(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _ids(path: str, text: str | None, end: int) -> np.ndarray:
    from tokenizers import Tokenizer

    return np.array([*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, end], "<u4")


@pytest.mark.parametrize("support", [0.001, 0.1])
def test_exact_groups(docs, empty, support):
    groups = defaultdict(list)
    for i, t in enumerate(_texts()):
        groups[re.sub("[\x20\x09-\x0d]", "", t or "")].append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    got = {r.doc_id: tuple(r)[1:] for r in exact_groups(docs, support=support).collect()}
    assert got == want
    left = drop_exact_copies(docs.unionByName(docs), support=support)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i, w in want.items() if w[2])
    assert exact_groups(empty).count() == 0 and drop_exact_copies(empty).count() == 0


def test_source_mix(docs, empty):
    rows = mix_counts(docs).collect()
    sizes = {i: len(re.findall("[^\x20\x09-\x0d]+", t or "")) for i, t in enumerate(_texts())}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    sources = defaultdict(list)
    for r in rows:
        sources[r.source].append(r)
    names = sorted(sources, key=lambda s: (s is None, s))
    total = {s: sum(r["size"] for r in sources[s]) for s in names}
    weight, left, target = dict(zip(names, [5, 2, 1] * 9)), 1.5 * sum(total.values()), {}
    while True:  # targets one by one: cap the sources that are above, share the rest again
        open_ = [s for s in names if s not in target]
        unit = left / sum(weight[s] for s in open_)
        above = [s for s in open_ if unit * weight[s] > 2 * total[s]]
        if not above:
            target |= {s: unit * weight[s] for s in open_}
            break
        for s in above:
            target[s] = 2 * total[s]
            left -= target[s]
    for s in names:
        assert sources[s][0].target == pytest.approx(target[s])
        taken = sum(r["size"] * r.times for r in sources[s])
        assert abs(taken - target[s]) <= max(r["size"] for r in sources[s]) / 2 + 1
        assert all(r.times <= 2 for r in sources[s])
    again = Counter(r.doc_id for r in mixed_documents(docs).collect())
    assert again == Counter({r.doc_id: r.times for r in rows if r.times})
    assert mix_counts(empty).count() == 0


def test_licences(spark, empty):
    bsd = (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n"
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the\nfollowing disclaimer in the "
        "documentation and/or other materials provided with the distribution."
    )
    end = " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    texts = [None, "", "No licence here.", "Text without end\nReleased under the MIT License\nmore", bsd, bsd + end, "Licensed under CC BY 4.0. Licensed under CC BY 4.0."]
    found = licence_statements(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(3, "MIT"), (4, "BSD-2-Clause"), (5, "BSD-3-Clause"), (6, "CC-BY-4.0"), (6, "CC-BY-4.0")]
    assert licence_statements(empty).count() == 0


def test_licence_files(spark):
    # The usual files, with a made-up holder.
    mit = """MIT License

Copyright (c) 2020 A Name

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED.
"""
    isc = """ISC License

Copyright (c) 2020, A Name

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
    texts = [mit, isc, mit.replace("\n", "\r\n"), "/*\n * " + isc.replace("\n", "\n * ") + "/"]
    found = licence_statements(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(0, "MIT"), (1, "ISC"), (2, "MIT"), (3, "ISC")]


def test_licence_titles_notices_and_holders(spark):
    # Openings of the usual files and notices, with made-up holders.
    clause = "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n\n2. "
    clause += "Redistributions in binary form must reproduce the above copyright notice,\n   this list of conditions and the following disclaimer in the documentation\n"
    clause += "   and/or other materials provided with the distribution.\n\n"
    end = "may be used to endorse or promote products derived from\n   this software without specific prior written permission.\n"
    notice = "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {} Public\nLicense as published by the Free Software "
    notice += "Foundation; either\nversion {} of the License, or (at your option) any later version.\n"
    want = {
        f"1. {clause}3. Neither the name of A Name, Inc. nor the names of its\n   contributors {end}": ["BSD-3-Clause"],
        f"* {clause}* Neither the name of Name nor the names of its contributors {end}": ["BSD-3-Clause"],
        f"1. {clause}THIS SOFTWARE IS PROVIDED": ["BSD-2-Clause"],
        "                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n\n   TERMS": ["Apache-2.0"],
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007": ["GPL-3.0-only"],
        notice.format("Lesser General", "2.1"): ["LGPL-2.1-or-later"],
        notice.format("General", "2"): ["GPL-2.0-or-later"],
        "We read the Apache License Version 2.0, January 2004 edition, aloud.": [],
    }
    found = defaultdict(list)
    for r in licence_statements(spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")).collect():
        found[r.doc_id].append(r.licence)
    assert [found[i] for i in range(len(want))] == list(want.values())


def test_licence_lines_without_end_marks(spark):
    text = "A title\nReleased under the MIT License\nLicensed under CC BY 4.0\n\nLicensed under CC0 1.0\nmore"
    found = licence_statements(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [r.licence for r in found] == ["MIT", "CC-BY-4.0", "CC0-1.0"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_encoder_equals_tokenizer(name):
    from tokenizers import Tokenizer

    path, r = _tokenizer(name), random.Random(5)
    alphabet = [*"aXz09 ' \t\n.,!?_sÉß", "Σ", "İ", "́", "\x85", "\xa0", " ", "\x1c", "\x00", "漢", "😀", "J̌", "'re ", "<|endoftext|>", "<|ENDOFTEXT|>", "<|StartOfText|>"]
    texts = ["".join(r.choices(alphabet, k=r.randint(0, 30))) for _ in range(5000)]
    want = [np.array(e.ids, "<u4").tobytes() for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert list(WordEncoder(path).encode(texts)) == want


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_plain_words_need_only_merges(monkeypatch, name):
    encoder, text = WordEncoder(_tokenizer(name)), "Plain words, naïve ones; and again: plain words."
    want = encoder._encode([text])
    monkeypatch.setattr(encoder, "_encode", lambda texts: [pytest.fail(f"{t!r} went through the whole tokenizer") for t in texts])
    assert list(encoder.encode([text])) == want


def test_kept_words_stay_bounded(monkeypatch):
    monkeypatch.setattr("tonnage.llm.tokens.MAX_WORDS", 50)
    encoder = WordEncoder(_tokenizer("byte_bpe_50k.json"))
    for n in range(5):
        texts = [f"{a}{b}{'abcde'[n]} again" for a in "abcdefgh" for b in "abcdefgh"]
        for _ in zip(texts, encoder.encode(texts)):  # stops at the last text and never asks for more
            pass
        assert len(encoder._ids) <= 50


def test_encoding_takes_little_more_than_the_texts():
    encoder, texts = WordEncoder(_tokenizer("byte_bpe_50k.json")), ["a b c d " * 500 + "e"] * 1000
    tracemalloc.start()
    try:
        assert sum(1 for _ in encoder.encode(texts)) == 1000
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()


def test_packing(docs, empty):
    path = _tokenizer("byte_bpe_50k.json")
    rows = packed_pieces(docs, path, size=64, open_windows=3).collect()
    parts, windows = defaultdict(dict), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) // 4 > 0
        parts[r.doc_id][r.start] = r.ids
        windows[r.sequence_id].append((r.offset, r.length))
    for i, t in enumerate(_texts()):
        assert b"".join(x for _, x in sorted(parts[i].items())) == _ids(path, t, 0).tobytes()
    for pieces in windows.values():
        at = 0
        for offset, n in sorted(pieces):
            assert offset == at
            at += n
        assert at <= 64
    assert sum(sum(n for _, n in w) < 64 for w in windows.values()) == 1
    assert packed_pieces(empty, path).count() == 0


def test_token_files(docs, empty):
    path = _tokenizer("word_bpe_49k.json")
    files = write_token_files(docs, path, end_id=2)
    got = {r.doc_id: (r.start, r.n_tokens, zlib.crc32(r.ids)) for r in read_token_files(files).collect()}
    start, every = 0, []
    for i, t in enumerate(_texts()):
        ids = _ids(path, t, 2)
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
        every += ids.tolist()
    for f in files.collect():
        one = TokenFile(f.location)
        for at in range(0, one.n_ids, 97):
            assert one.ids(at, at + 1).tolist() == [every[f.start + at]]
    assert read_token_files(write_token_files(empty, path, 2)).count() == 0


def test_web_archives(spark):
    html = ["<p>é</p>", None, "", "<p>é</p>", "x" * 9, "x" * 9]
    pages = spark.createDataFrame([(9 - i, None if i == 4 else f"http://e.example.org/{i} ü\r\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    archives = write_archives(pages)
    got = {r.page_id: r for r in read_archives(archives).collect()}
    for i, h in enumerate(html):
        data, r = (h or "").encode(), got[9 - i]
        first = min(9 - j for j, x in enumerate(html) if (x or "") == (h or ""))
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first == 9 - i else ("revisit", first))
        assert r.payload is None if r.refers_to else bytes(r.payload) == data
    assert {r.record_type for r in read_archives(write_archives(pages, min_bytes=10)).collect()} == {"response"}
    assert read_archives(write_archives(pages.limit(0))).count() == 0


def test_zip64_directory(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    package = io.BytesIO()
    with zipfile.ZipFile(package, "w") as z:
        z.writestr("a", b"0123456789" * 5)
        z.writestr("b", b"abcdefghij" * 5)
        z.comment = b"made for the test"
    (tmp_path / "x.zip").write_bytes(package.getvalue())
    found = StoredZip(str(tmp_path / "x.zip"))
    assert found.names() == ["a", "b"] and found.read("b", 10, 3) == b"abc" and len(found.read("a")) == 50


def test_repeated_passages(docs, empty):
    data = [(t or "").encode() for t in _texts()]
    seen = Counter(b[i : i + 200] for b in data for i in range(len(b) - 199))
    got = {r.doc_id: r for r in without_repeats(docs).collect()}
    assert len(got) == len(data)
    for k, b in enumerate(data):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                gone[i : i + 200] = True
        assert bytes(got[k].kept) == bytes(x for x, g in zip(b, gone) if not g) and got[k].n_bytes == len(b)
        assert sum(s.end - s.start for s in got[k].removed) == gone.sum()
    assert without_repeats(empty).count() == 0


def test_texts_are_compressed_before_they_move(docs):
    texts = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("data"), "doc_id")
    size = F.sum(F.octet_length("data"))
    assert _compressed(texts).agg(size).first()[0] < 0.7 * texts.agg(size).first()[0]


def test_matches_are_rows_of_blocks_not_of_texts(spark):
    # Made-up texts, each there twice, so that every bucket finds positions in every text.
    texts = [_words(i % 100, 200) for i in range(200)]
    docs = spark.createDataFrame([(t.encode(), i) for i, t in enumerate(texts)], "data binary, id long").coalesce(2)
    blocks, buckets = _compressed(docs), 5
    dealt = repeated_passages._dealt(blocks, lambda n: (repeated_passages.sampled(n, 200), 68), buckets, "u8")
    assert 0 < repeated_passages._matches(dealt, "u8").count() <= 2 * buckets


def test_repeats_in_many_buckets(docs, monkeypatch):
    want = {r.doc_id: r for r in without_repeats(docs).collect()}
    monkeypatch.setattr(repeated_passages, "HELD", 100)
    assert {r.doc_id: r for r in without_repeats(docs).collect()} == want


def test_patterned_texts_are_told_apart(spark):
    # Every stretch of these patterns sums to the same polynomial modulo a high power of two.
    texts = []
    for a, b in ("ab", "aq", "AQ", "08"):
        pattern = "".join(a if bin(i).count("1") % 2 else b for i in range(128))
        start = _words(ord(a), 40)[:72]
        texts += [start + pattern, start + pattern.translate({ord(a): b, ord(b): a})]
    rows = without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in rows} == dict(enumerate(texts))


def test_weighted_signatures_are_unbiased():
    r, errors = np.random.default_rng(3), []
    for _ in range(40):
        keys, a = r.integers(0, 2**63, 200).astype("u8"), r.integers(1, 7, 200)
        b = np.where(r.random(200) < 0.4, r.integers(1, 7, 200), a)
        first, second = signatures([(keys, a), (keys, b)], 512)
        errors.append((first == second).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.012


def test_near_copies(docs, empty):
    bags = []
    for t in _texts():
        w = re.findall(r"\w+", (t or "").lower())
        n = min(5, len(w))
        bags.append(Counter(tuple(w[i : i + n]) for i in range(len(w) - n + 1)) if n else Counter())
    least = list(range(len(bags)))
    for _ in bags:  # smallest number reachable over links
        for i, a in enumerate(bags):
            for j, b in enumerate(bags):
                if a and b and (a & b).total() >= 0.8 * (a | b).total():
                    least[i] = min(least[i], least[j])
    got = {r.doc_id: r.class_id for r in near_copy_classes(docs).collect()}
    assert got == dict(enumerate(least))
    left = drop_near_copies(docs.withColumnRenamed("row", "gone")).withColumnRenamed("gone", "row")
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(set(least))
    assert near_copy_classes(empty).count() == 0


def test_near_copies_in_large_groups(spark):
    # Made-up words. Five edits leave two texts at most 0.78 alike, one edit 0.95, three edits of one original 0.86.
    r, words = random.Random(3), [f"w{i}" for i in range(200)]

    def edited(text, n):
        out = list(text)
        for i in r.sample(range(5, 195, 5), n):
            out[i] = f"x{r.getrandbits(60)}"
        return out

    unlike = [edited(words, 5) for _ in range(800)]
    twins = [edited(t, 1) for t in unlike]
    other = [f"v{i}" for i in range(200)]
    texts = unlike + twins + [edited(other, 3) for _ in range(600)] + [other]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {x.doc_id: x.class_id for x in near_copy_classes(docs).collect()}
    assert got == {i: i % 800 if i < 1600 else 1600 for i in range(len(texts))}


def test_components(spark):
    links = [(i, i + 1) for i in range(20, 40)] + [(1, 9), (9, 5), (7, 7)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 20 for i in range(21, 41)}, 9: 1, 5: 1}


def test_hilbert_keys_visit_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    path = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(512)) and (abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_nearest_neighbours(spark):
    r = np.random.default_rng(2)
    data = [v.tolist() for v in r.normal(size=(3000, 8))]
    data[5:9] = [None, [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8]
    data[100:400] = [data[100]] * 300
    vectors = spark.createDataFrame(list(enumerate(data)), "vec_id long, embedding array<double>")
    got = defaultdict(dict)
    for x in nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, k=10).collect():
        got[x.query_id][x.rank] = x.vec_id
    ids = np.array([i for i in range(3000) if i not in range(5, 9)])
    matrix, hits = np.array([data[i] for i in ids]), []
    for q in range(0, 3000, 50):
        others = ids[ids != q]
        scores = (matrix[ids != q] * np.array(data[q])).sum(1)
        want = others[np.lexsort((others, -scores))[:10]]
        assert sorted(got[q]) == list(range(1, 11))
        hits.append(len(set(want) & set(got[q].values())) / 10)
    assert np.mean(hits) >= 0.9
    assert nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0

    again = vectors.where("vec_id BETWEEN 500 AND 600")
    repeated = again.unionByName(again.where("vec_id = 520").crossJoin(spark.range(30)).drop("id"))
    rows = [nearest_neighbours(v, F.col("vec_id") == 500, k=20).orderBy("rank").collect() for v in (again, repeated)]
    assert rows[0] == rows[1] and [x.rank for x in rows[0]] == list(range(1, 21))


def test_stores_are_found_by_the_names_spark_gives_them(monkeypatch):
    monkeypatch.setattr(files.fs, "FileSystem", type("Store", (), {"from_uri": staticmethod(lambda uri: uri)}))
    assert [files._at(f"{s}://b/k") for s in ("s3a", "s3n", "s3", "file")] == ["s3://b/k", "s3://b/k", "s3://b/k", "file://b/k"]
    assert files._at("/tmp/x") == "/tmp/x"


def test_quality(spark, empty):
    texts = [_words(i, 60) if i % 3 else _words(i, 60).upper().replace(" ", "!! ") for i in range(300)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("score", F.lit("mine"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(151, None)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality_scores(docs, model).collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.7) == (i % 3 > 0) for i in range(150, 300)]) > 0.97
    assert keep_good(docs, model).columns == docs.columns
    assert fit([features("a b")], np.array([True])).score(features("c")) == pytest.approx(2 / 3)
    assert quality_scores(empty, fit_quality(empty, labels)).count() == 0


def test_fitting_quality_takes_little_more_than_the_rows():
    r = np.random.default_rng(1)
    rows = [np.unique(r.integers(0, 1 << 18, 3000)).astype("i4") for _ in range(2000)]
    tracemalloc.start()
    try:
        fit(rows, np.arange(2000) % 2 == 0)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < sum(x.nbytes for x in rows)
