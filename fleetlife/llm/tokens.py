"""Exact byte-level BPE token ids for batches of texts, encoding each distinct word once.

A byte-level BPE tokenizer first splits a text into pre-tokens and never lets one run from a visible character
into the white space after it. A text can therefore be cut before every space that follows a visible character
and its parts encoded apart: the ids, put together, are those of the whole text. Natural text repeats most of its
words, so encoding only the distinct parts of a batch is several times faster than encoding every text.
"""

from __future__ import annotations

import os
import re
import sys
import types
import zlib
from collections.abc import Iterator, Sequence

import numpy as np

END_ID = 2
#: Cached parts per worker; the cache starts again when it is full, which costs time but changes no id.
CACHE_PARTS = 250_000
#: Parts encoded in one call; the tokenizer needs some hundred bytes of memory for each token of a call.
PARTS_PER_CALL = 8192
#: Characters of the texts that are encoded together.
GROUP_CHARS = 500_000

_ODD_SPACE = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S)(?= )")


def default_tokenizer_path() -> str:
    """``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def split_parts(text: str) -> list[str]:
    """Cut ``text`` before each space that follows a visible character; the parts joined give the text."""
    if _ODD_SPACE.search(text):
        return _CUT.split(text)
    first, *rest = text.split(" ")
    parts = [" " + word for word in rest]
    return [first, *parts] if first else parts


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + lengths[i] - 1`` for each i, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class _Numbered(dict):
    """Numbers keys from 0 as they are first looked up, and lists the keys that are new."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


class WordCachedEncoder:
    """Encodes texts with a byte-level BPE tokenizer file, without adding special tokens.

    A special token that is written out in a text gets its own id. A null text counts as empty.
    """

    def __init__(self, path: str, cache_parts: int = CACHE_PARTS):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._cache_parts = cache_parts
        # In the byte-level alphabet each character of a token stands for one byte.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self._token_bytes[number] = len(token)
        self._clear()

    def _clear(self) -> None:
        self._known = _Numbered()
        self._ids = np.empty(0, np.uint32)
        self._start = np.empty(0, np.int64)
        self._length = np.empty(0, np.int64)

    def _learn(self, parts: list[str]) -> None:
        """Encode the parts in runs, new ones from each part without a leading space, and cut the ids at their ends."""
        starts = [i for i, part in enumerate(parts) if i % PARTS_PER_CALL == 0 or part[0] != " "]
        found = []
        for i, j in zip(starts, [*starts[1:], len(parts)], strict=True):
            encoding = self._tokenizer.encode_batch_fast(["".join(parts[i:j])], add_special_tokens=False)[0]
            found.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(found)
        ends = np.cumsum(np.fromiter((len(x) if x.isascii() else len(x.encode()) for x in parts), np.int64, len(parts)))
        cuts = np.searchsorted(np.cumsum(self._token_bytes[ids]), ends) + 1
        self._start = np.concatenate([self._start, len(self._ids) + np.append(0, cuts[:-1])])
        self._length = np.concatenate([self._length, np.diff(cuts, prepend=0)])
        self._ids = np.concatenate([self._ids, ids])

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and the number of ids of each text."""
        if len(self._known) > self._cache_parts:
            self._clear()
        parts: list[str] = []
        ends = [0]
        for text in texts:
            if text:
                parts += split_parts(text)
            ends.append(len(parts))
        codes = np.fromiter(map(self._known.__getitem__, parts), np.int64, len(parts))
        if self._known.new:
            new, self._known.new = self._known.new, []
            try:
                self._learn(new)
            except BaseException:
                # Numbers without ids would spoil later calls.
                self._clear()
                raise
        lengths = self._length[codes]
        ids = self._ids[ragged(self._start[codes], lengths)]
        return ids, np.diff(np.append(0, np.cumsum(lengths))[ends])


def worker_encoder(path: str) -> WordCachedEncoder:
    """The encoder of this worker process, kept from task to task.

    Loading the tokenizer takes as long as encoding a few megabytes, and a worker that loads it for every task grows.
    Spark sends this module's functions anew with each task, so the encoder is kept among the loaded modules.
    """
    kept = sys.modules.setdefault("fleetlife_encoders", types.ModuleType("fleetlife_encoders"))
    if path not in vars(kept):
        vars(kept)[path] = WordCachedEncoder(path)
    return vars(kept)[path]


def encode_documents(encoder: WordCachedEncoder, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """Each text's ids with the end id behind them, as little-endian unsigned 32-bit integers.

    Texts are encoded in small groups, so that a batch of very long ones needs little memory at once.
    """
    group: list[str | None] = []
    chars = 0
    for i, text in enumerate(texts):
        group.append(text)
        chars += len(text) if text else 0
        if chars >= GROUP_CHARS or i == len(texts) - 1:
            ids, lengths = encoder.encode(group)
            ends = np.cumsum(lengths)
            for end, length in zip(ends, lengths, strict=True):
                yield np.append(ids[end - length : end], np.uint32(END_ID)).astype("<u4")
            group, chars = [], 0


def crc32_of(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
