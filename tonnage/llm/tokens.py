"""Token ids of many texts with a tokenizer file, each distinct word encoded once.

The tokenizers here never join characters across white space, so a text's ids are those of its
words in order. Words repeat, so a group of texts is cut at its spaces into numbered distinct words, each of them is
encoded once, and the ids are put together by number. Each worker also keeps the ids of the words it has met, up to a
bounded number, and only new words go through the tokenizer. Ids are held as little-endian
unsigned 32-bit integers.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .caches import keep, release_others

# Unicode white space.
_SPACE = "\t-\r \x85\xa0  -     　"
# Latin letters and ASCII marks. Between two of these runs every pattern of the tokenizers here cuts; that holds
# if no other letter, combining mark or control character follows, and apostrophes may begin a contraction.
_LETTERS, _MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", "!-&(-/:-@\\[-`{-~"
_ENDS = "(?![^\t\n\r -~])"
# Byte-level tokenizers keep white space; one space belongs to the word behind it.
_WITH_SPACE = re.compile(
    f" ?[{_LETTERS}]++{_ENDS}| ?[{_MARKS}]++{_ENDS}(?!')| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
# Tokenizers with word ends drop white space and case.
_WITHOUT_SPACE = re.compile(f"[{_LETTERS}]++{_ENDS}|[{_MARKS}]++{_ENDS}(?!')|[^ \t\n\r]+")
# Such a run is one piece to every tokenizer here, so the merges alone give its ids.
_ONE_PIECE = re.compile(f" ?(?:[{_LETTERS}]+|[{_MARKS}]+)")
_BEYOND_LATIN = re.compile("[^\x00-\xff]")
# Words kept by one worker (about 200 bytes each), and the longest word worth keeping.
MAX_WORDS = 400_000
MAX_WORD_CHARS = 100
# Characters encoded together.
GROUP_CHARS = 4_000_000
# Texts of a group whose ids are put together at once.
BLOCK_TEXTS = 128


class WordEncoder:
    """Encodes texts with the tokenizer in ``path`` (a ``tokenizers`` JSON file).

    Use :func:`word_encoder`, which keeps the words over the tasks of a worker.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import json

        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self._specials = [t["content"] for t in spec["added_tokens"]]
        kind = spec["pre_tokenizer"]["type"]
        ends = spec["model"].get("end_of_word_suffix")
        if kind == "ByteLevel" and spec["normalizer"] is None and not spec["pre_tokenizer"]["add_prefix_space"]:
            self._words = _WITH_SPACE
        elif ends and any("\\s" in str(x.get("pattern", "")) for x in (spec["normalizer"] or {}).get("normalizers", [])):
            self._words = _WITHOUT_SPACE
        else:
            self._words = None
        self._ids: dict[str, bytes] = {}
        self._bytes = [i.to_bytes(4, "little") for i in range(max(self._tokenizer.get_vocab().values()) + 1)]
        # Byte-level vocabularies write printable bytes as themselves and the others, in order, as the characters from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self._written = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in printable)}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of new words."""
        merge, written, others = self._tokenizer.model.tokenize, self._written, []
        space = chr(written[ord(" ")])
        for word in words:
            if _ONE_PIECE.fullmatch(word):
                folded = self._folded(word)
                # Of the ASCII characters in such a run, only the space isn't written as itself.
                tokens = merge(folded.replace(" ", space) if folded.isascii() else folded.encode().decode("latin-1").translate(written))
                self._ids[word] = b"".join([self._bytes[t.id] for t in tokens])
            else:
                others.append(word)
        self._ids.update(zip(others, self._encode(others)))

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        group: list[str] = []
        chars = 0
        for text in texts:
            group.append(text)
            chars += len(text)
            if chars >= GROUP_CHARS:
                yield from self._group(group)
                group, chars = [], 0
        yield from self._group(group)

    def _folded(self, text: str) -> str:
        """The text in lower case where the tokenizer drops case and both agree on what that is."""
        return text.lower() if self._words is _WITHOUT_SPACE and not _BEYOND_LATIN.search(text) else text

    def _has_special(self, text: str) -> bool:
        """Whether a special token is in the text. Tokenizers that drop case find it in any case."""
        text = text.lower() if self._words is _WITHOUT_SPACE else text
        return any(s in text for s in self._specials)

    def _group(self, texts: list[str]) -> Iterator[bytes]:
        if self._words is None:
            yield from self._encode(texts)
            return
        if not texts:
            return
        split = pc.split_pattern(pa.array(texts, pa.string()), " ")
        coded = split.flatten().dictionary_encode()
        words, number = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().copy()
        starts, ends = split.offsets.to_numpy()[:-1].copy(), split.offsets.to_numpy()[1:].copy()
        del split, coded
        # A tokenizer cuts special tokens out of a text first, so such texts are encoded whole.
        special = [self._has_special(t) for t in texts]
        alone = np.zeros(len(texts), bool)
        if self._words is _WITH_SPACE:
            # White space in a row belongs together, so texts that have it at a space are read as one word.
            alone = np.logical_or.reduceat(np.array([not w or w[-1].isspace() for w in words])[number], starts)
            # The first word of a text has no space before it.
            first = number[starts]
            number[starts] = len(words) + np.arange(len(texts))
            words = [f" {w}" for w in words] + [words[i] for i in first]
        else:
            words = [self._folded(w) for w in words]
        cut, spelled = self._words.findall, [self._ids.get(w) for w in words]
        parts = {i: cut(words[i]) for i, ids in enumerate(spelled) if ids is None}
        apart = {i: self._words.findall(self._folded(texts[i])) for i in np.flatnonzero(alone) if not special[i]}
        new = list(set().union(*parts.values(), *apart.values()) - self._ids.keys())
        self._learn(new)
        get = self._ids.__getitem__
        for i, p in parts.items():
            spelled[i] = b"".join(map(get, p))
        whole = {i: b"".join(map(get, p)) for i, p in apart.items()}
        sizes = np.array([len(ids) // 4 for ids in spelled])
        begins, every = sizes.cumsum() - sizes, np.frombuffer(b"".join(spelled), "<u4")
        self._forget(new)
        del words, spelled, parts, apart, new
        for first in range(0, len(texts), BLOCK_TEXTS):
            block = range(first, min(first + BLOCK_TEXTS, len(texts)))
            numbers = number[starts[block[0]] : ends[block[-1]]]
            count = sizes[numbers]
            until = count.cumsum()
            ids = every[np.arange(until[-1]) + np.repeat(begins[numbers] - until + count, count)]
            stops = until[ends[block] - starts[first] - 1].tolist()
            for i, start, stop in zip(block, [0, *stops], stops):
                if special[i]:
                    yield self._encode([texts[i]])[0]
                else:
                    yield whole[i] if i in whole else ids[start:stop].tobytes()

    def _forget(self, new: list[str]) -> None:
        """Of the words just learned, keep as many as there is room for. Frequent words come early, so the first ones are kept.

        This comes before a group's ids are handed out, as a caller may stop at the last text."""
        room = max(0, MAX_WORDS - len(self._ids) + len(new))
        long = [w for w in new[:room] if len(w) > MAX_WORD_CHARS]
        for word in long + new[room:]:
            del self._ids[word]


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for the tokenizer in ``path``."""
    release_others("tokens")
    keep("tokens", _encoder.cache_clear)
    return _encoder(path)
