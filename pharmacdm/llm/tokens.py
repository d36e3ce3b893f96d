"""Token ids of whole texts by a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from pharmacdm.llm.words import hash_spans, text_buffers, text_slices

#: How byte-level BPE splits a text into words before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_MARK = np.isin(np.arange(256), [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])
#: First bytes of characters beyond ASCII among which there are white spaces.
_MAYBE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_MOST_KEPT = 2_000_000
#: Bytes of text looked up at once.  Some twenty arrays of this length and more are needed for them.
_AT_ONCE = 1_000_000


def _byte_characters() -> dict[str, int]:
    """The printable character that byte-level BPE files write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def _read(path: str, changed: int) -> tuple[tiktoken.Encoding, np.ndarray, dict[str, int]]:
    """Encoding, ids and added tokens of the file as it was ``changed`` last; a process keeps them for its next task."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, added = content["model"], content.get("added_tokens") or []
    byte_of = _byte_characters()
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    tokens = list(dict.fromkeys([*byte_of, *merged]))
    ranks = {bytes(byte_of[c] for c in token): rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding("texts", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = np.array([model["vocab"][token] for token in tokens], np.uint32)
    return encoding, ids, {token["content"]: token["id"] for token in sorted(added, key=lambda token: -len(token["content"]))}


def _added_tokens(path: str) -> dict[str, int]:
    """Strings that the file gives an id of their own, longest first."""
    return _read(path, os.stat(path).st_mtime_ns)[2]


def _encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The file's merges as an encoding, and the id of each of its ranks."""
    return _read(path, os.stat(path).st_mtime_ns)[:2]


class TextTokenizer:
    """Encodes texts piece by piece and remembers the ids of each piece.

    ``path`` names the JSON file of a byte-level BPE tokenizer.  Strings of added
    tokens, such as <|endoftext|>, get the file's ids.  Texts are cut before a lone white space and before
    a punctuation mark that follows a letter.  The word pattern always cuts there,
    so the ids are the same as for the whole text, and most pieces have been seen
    before.
    """

    def __init__(self, path: str):
        self.encoding, self.id_of_rank = _encoding(path)
        self.added = _added_tokens(path)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int64)
        self.ends = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        around = np.concatenate((np.full(3, 32, np.uint8), data, np.full(1, 32, np.uint8)))
        before, here, after = around[2:-2], data, around[4:]
        maybe_before = _MAYBE_SPACE[around[1:-3]] | _MAYBE_SPACE[around[:-4]]
        lone = _SPACE[here] & ~_SPACE[before] & ~_SPACE[after] & ~_MAYBE_SPACE[after] & ~maybe_before
        cut = lone | (_MARK[here] & _LETTER[before])
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.flatnonzero(cut)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        encoded = [self.encoding.encode_ordinary(piece) for piece in pieces]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        slots = np.arange(len(self.ends) - 1, len(self.ends) - 1 + len(encoded))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(lengths)))
        ranks = np.fromiter(chain.from_iterable(encoded), np.int64, int(lengths.sum()))
        self.ids = np.concatenate((self.ids, self.id_of_rank[ranks]))
        at = np.searchsorted(self.known, hashes)
        self.known, self.slots = np.insert(self.known, at, hashes), np.insert(self.slots, at, slots)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in order; null and empty texts have none."""
        if not self.added:
            yield from self._encode_ordinary(texts)
            return
        pattern = "|".join(map(re.escape, self.added))
        marked = pc.match_substring_regex(texts.fill_null(""), pattern).to_numpy(zero_copy_only=False)
        for row, ids in enumerate(self._encode_ordinary(texts)):
            if marked[row]:
                parts = re.split(f"({pattern})", texts[row].as_py())
                between = list(self._encode_ordinary(pa.array(parts[::2], pa.string())))
                added = [np.array([self.added[token]], np.uint32) for token in parts[1::2]]
                ids = np.concatenate([between[0], *(part for pair in zip(added, between[1:]) for part in pair)])
            yield ids

    def _encode_ordinary(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for rows in text_slices(texts, _AT_ONCE):
            data, offsets = text_buffers(texts[rows])
            starts = self._cuts(data, offsets)
            if not len(starts):
                yield from (np.zeros(0, np.uint32) for _ in range(len(offsets) - 1))
                continue
            ends = np.append(starts[1:], len(data))
            hashes, sample, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
            if len(self.known) > _MOST_KEPT:
                self._forget()
            new = ~np.isin(hashes, self.known, assume_unique=True)
            if new.any():
                raw = data.tobytes()
                self._learn(hashes[new], [raw[starts[i] : ends[i]].decode() for i in sample[new]])
            slots = self.slots[np.searchsorted(self.known, hashes)][which]
            lengths = self.ends[slots + 1] - self.ends[slots]
            total = np.concatenate(([0], np.cumsum(lengths)))
            ids = self.ids[np.arange(total[-1]) + np.repeat(self.ends[slots] - total[:-1], lengths)]
            borders = total[np.searchsorted(starts, offsets)]
            yield from (ids[low:high] for low, high in zip(borders[:-1], borders[1:]))
