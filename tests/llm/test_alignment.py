"""Token alignment against a plain version that looks at every pair of tokens, on texts made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tonnage.llm.alignment import TokenizerPair, aligned_tokens, overlaps, ranks, with_link_counts


@pytest.fixture(scope="module")
def files():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_ranks_and_overlaps():
    r = random.Random(3)
    for _ in range(300):
        end = r.randint(1, 80)
        lists = sorted(([*sorted(r.sample(range(1, end), r.randint(0, min(end - 1, r.choice([2, 70]))))), end] for _ in "ab"), key=len)
        short, long = map(np.array, lists)
        assert ranks(short, long).tolist() == [sum(x <= e for x in long) for e in short]
        cut, other_cut, own, other = overlaps(short, long)
        common = sorted({*lists[0]} & {*lists[1]})
        assert [lists[0][i - 1] for i in cut] == common == [lists[1][i - 1] for i in other_cut]
        starts = [[0, *x[:-1]] for x in lists]
        want = [(i, j) for i, e in enumerate(lists[0]) for j, f in enumerate(lists[1]) if starts[0][i] < f and starts[1][j] < e]
        assert list(zip(own.tolist(), other.tolist())) == want


def _tokens(files, text):
    """(id, start, end) of each token by both tokenizers."""
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    out, data = [], f" {text}".encode()
    # Bytes before each character of the text with its leading space.
    before = np.cumsum([0] + [len(c.encode()) for c in f" {text}"]).tolist()
    vocabulary = {i: t for t, i in first.get_vocab().items()}
    lengths = [len(vocabulary[i]) for i in first.encode(f" {text}", add_special_tokens=False).ids]
    out.append((first.encode(f" {text}", add_special_tokens=False).ids, lengths))
    ids = second.encode(text)
    out.append((ids, [1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode()) for i in ids]))
    assert all(sum(n) == before[-1] == len(data) for _, n in out)
    return [[(i, sum(n[:k]), sum(n[: k + 1])) for k, i in enumerate(ids)] for ids, n in out]


def _texts():
    r = random.Random(8)
    words = ["the", "tokenizer", "Éclair", "漢字", "42", "...", "don't", "<s>", "<|endoftext|>", "x\n", "\t", "", "naïve", "ﬁ", "<0x41>"]
    return [" ".join(r.choices(words, k=r.randint(1, 12))) for _ in range(40)] + ["a", " ", "\x00", "the", "the"]


@pytest.mark.parametrize("frequent", [5, 1 << 20])
def test_alignment(spark, files, frequent):
    texts = _texts()
    odd = [None, "", "a ▁b"]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts + odd)], "doc_id long, text string, row int, groups string")
    links, want = defaultdict(Counter), {}
    for i, text in enumerate(texts):
        if not text:
            continue
        a, b = _tokens(files, text)
        links[i].update((x, y) for x, s, e in a for y, t, f in b if s < f and t < e)
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [[",".join(str(i) for i, s, e in side if lo <= s and e <= hi) for side in (a, b)] for lo, hi in zip([0, *ends], ends)]
        want[i] = [len(a), len(b), len(ends), sum(links[i].values()), ";".join("|".join(g) for g in groups)]
    count = Counter(pair for found in links.values() for pair in found)
    most = Counter()
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    got = {r[0]: list(r)[1:] for r in with_link_counts(aligned_tokens(docs, *files), frequent).collect()}
    for i in range(len(texts + odd)):
        if i not in want:
            assert got[i] == [0, 0, 0, 0, "", 0, 0]
            continue
        best = sum(n for pair, n in links[i].items() if count[pair] == most[pair[0]])
        assert got[i] == [*want[i], best, sum(n * count[pair] for pair, n in links[i].items())]


def test_no_texts(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert with_link_counts(aligned_tokens(docs, *files)).count() == 0


def test_repeated_words_are_encoded_once(files):
    pair, seen = TokenizerPair(*files), []
    for name, call in (("_first", "encode_batch_fast"), ("_second", "encode")):
        encode = getattr(getattr(pair, name), call)
        setattr(pair, name, SimpleNamespace(**{call: lambda texts, encode=encode, **options: seen.extend(texts) or encode(texts, **options)}))
    counts, *_ = pair.align(["the same made-up words, the same words"] * 500)
    assert len(counts) == 500 and counts.min() > 0 and sum(map(len, seen)) < 100


def test_words_align_like_whole_texts(files):
    r = random.Random(4)
    parts = ["the", " ", "  ", "\n", "\t", " \n", "\x1c", "\xa0", "\u3000", "é", "漢字", "'s", "don't", "▁", "1", "...", "y" * 120]
    texts = ["".join(r.choices(parts, k=r.randint(0, 9))) for _ in range(3000)]
    words, whole = TokenizerPair(*files), TokenizerPair(*files)
    whole._cut = lambda text: [text]
    for start in range(0, len(texts), 500):
        for a, b in zip(words.align(texts[start : start + 500]), whole.align(texts[start : start + 500])):
            assert np.array_equal(a, b)
