"""Words and word shingles of Arrow text columns as arrays of 64-bit hashes.

The arrays come straight from the column's buffers, so no Python object is made
per word.  Two words get the same hash only if they are equal, but for the chance
that two of n words collide, which is about n * n / 2**65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_seeds = np.random.default_rng(20240229)
_BYTE_VALUES = _seeds.integers(1, 2**63, 256, dtype=np.uint64)
_PLACES = _seeds.integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_SPANS_AT_ONCE = 100_000


def word_bytes(pattern_excludes: list[tuple[int, int]]) -> np.ndarray:
    """For each byte of lower-cased text, whether it belongs to a word; the ranges (both ends included) do not."""
    table = np.ones(256, dtype=bool)
    for first, last in pattern_excludes:
        table[first : last + 1] = False
    return table


#: Words of letters, digits and all characters beyond ASCII.
ALPHANUMERIC = word_bytes([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])
#: Words are what stands between white space.
NON_SPACE = word_bytes([(0x09, 0x0D), (0x20, 0x20)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each starts; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32) if len(texts) else np.zeros(1, dtype=np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2] if len(texts) else None
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(texts: pa.Array, size: int = 4_000_000) -> Iterator[slice]:
    """Row ranges of about ``size`` bytes of text; a longer text gets a range of its own."""
    _, offsets = text_buffers(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield slice(first, last)
        first = last


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span of bytes; spans are in order and do not overlap."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    for low in range(0, len(starts), _SPANS_AT_ONCE):
        part = slice(low, low + _SPANS_AT_ONCE)
        begin, end = starts[part] - starts[low], ends[part] - starts[low]
        size = int(end[-1])
        powers = np.full(size, _BASE)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[starts[low] : starts[low] + size]] * powers, out=sums[1:])
        back = np.full(size, _INVERSE)
        back[0] = 1
        np.multiply.accumulate(back, out=back)
        hashes[part] = mix((sums[end] - sums[begin]) * back[begin])
    return hashes


def find_words(texts: pa.Array, in_word: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, where words start and end in them, and for each text the number of its first word.

    A-Z are lower-cased unless ``fold`` is false.
    """
    data, offsets = text_buffers(texts)
    data = LOWER[data] if fold else data
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = in_word[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    starts[borders] = inside[1:-1][borders]
    ends[borders - 1] = inside[1:-1][borders - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    first_word = np.searchsorted(starts, offsets)
    return data, starts, ends, first_word


def hash_words(texts: pa.Array, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the number of its first word."""
    data, starts, ends, first_word = find_words(texts, in_word)
    return hash_spans(data, starts, ends), first_word


def hash_shingles(hashes: np.ndarray, first_word: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, and for each text the number of its first run.

    A text with fewer words, but not none, has one run: all its words.
    """
    counts = np.diff(first_word)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first_run = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(first_run[-1]) + np.repeat(first_word[:-1] - first_run[:-1], runs)
    lengths = np.repeat(np.minimum(counts, width), runs)
    shingles = lengths.astype(np.uint64)
    padded = np.concatenate((hashes, np.zeros(width, dtype=np.uint64)))
    for place in range(width):
        shingles += np.where(place < lengths, padded[at + place] * _PLACES[place], np.uint64(0))
    return mix(shingles), first_run
