"""Rearrange texts so that a language model learns to fill in the middle."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmacdm.llm.words import text_buffers, text_slices

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Texts in a hundred that are rearranged, and among those the ones with the suffix first.
REARRANGED, SUFFIX_FIRST = 50, 80

_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_BYTE = np.uint64(8)


def _at_least(words: np.ndarray, value: int) -> np.ndarray:
    """The high bit of each byte that is ``value`` or more; bytes must be below 128."""
    return (words + _ONES * np.uint64(128 - value)) & _HIGH


def _spaces(words: np.ndarray) -> np.ndarray:
    """The high bit of each byte that is an ASCII white space."""
    low = words & ~_HIGH
    blank = _at_least(low, 32) & ~_at_least(low, 33)
    return (blank | (_at_least(low, 9) & ~_at_least(low, 14))) & ~words


class MarkedBytes:
    """Marked bytes of a long text, eight to a machine word, that can be counted and found by number."""

    def __init__(self, marks: np.ndarray):
        """``marks`` has the high bit of each marked byte set."""
        self.marks = marks
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)))

    def count(self, ends: np.ndarray) -> np.ndarray:
        """Marked bytes before each place."""
        word, byte = ends >> 3, (ends & 7).astype(np.uint64)
        earlier = (np.uint64(1) << (byte * _BYTE)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.marks[word] & earlier)

    def find(self, numbers: np.ndarray) -> np.ndarray:
        """The places of the marked bytes with these numbers, which count from 1."""
        word = np.searchsorted(self.before, numbers, side="left") - 1
        wanted = (numbers - self.before[word]).astype(np.uint64)
        # Byte i of the product is the number of marks in bytes 0 to i of the word.
        running = ((self.marks[word] >> np.uint64(7)) & _ONES) * _ONES
        reached = ((running | _HIGH) - wanted * _ONES) & _HIGH
        return word * 8 + 8 - np.bitwise_count(reached)


def mark_text(data: np.ndarray, offsets: np.ndarray) -> tuple[MarkedBytes, MarkedBytes]:
    """The last byte of every unit and the first byte of every character.

    ``data`` has the UTF-8 bytes of texts that start at ``offsets``.  A unit is a run of
    other characters with the white space before it; white space at the end of a text is a unit too.
    """
    padded = np.zeros((len(data) // 8 + 2) * 8, dtype=np.uint8)
    padded[: len(data)] = data
    words = padded.view("<u8")
    spaces = _spaces(words)
    following = spaces >> _BYTE
    following[:-1] |= spaces[1:] << np.uint64(56)
    ends = following & ~spaces
    last = offsets[1:][np.diff(offsets) > 0] - 1
    np.bitwise_or.at(ends, last >> 3, np.uint64(128) << ((last & 7).astype(np.uint64) * _BYTE))
    continued = words & ~(words << np.uint64(1)) & _HIGH
    return MarkedBytes(ends), MarkedBytes(~continued & _HIGH)


def _draws(seed: int, doc_id: int | None) -> np.ndarray:
    """Four random numbers below 2**32 that depend on the seed and the document alone."""
    name = "" if doc_id is None else doc_id
    return np.frombuffer(hashlib.sha256(f"{seed}:{name}".encode()).digest()[:16], ">u4").astype(np.int64)


def _rearrange(seed: int, rearranged: int, suffix_first: int) -> Callable:
    prefix_mark, suffix_mark, middle_mark = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for rows in text_slices(whole.column(1)):
                doc_ids, texts = whole.column(0)[rows], whole.column(1)[rows].fill_null("")
                data, offsets = text_buffers(texts)
                units, characters = mark_text(data, offsets)
                first = units.count(offsets[:-1])
                n = units.count(offsets[1:]) - first
                draws = np.array([_draws(seed, doc_id) for doc_id in doc_ids.to_pylist()]).reshape(-1, 4)
                marked = pc.match_substring_regex(texts, f"{PREFIX}|{SUFFIX}|{MIDDLE}").to_numpy(zero_copy_only=False)
                plain = (n == 0) | marked | (draws[:, 2] % 100 >= rearranged)
                form = np.where(plain, "plain", np.where(draws[:, 3] % 100 < suffix_first, "spm", "psm"))
                taken = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
                cuts = [np.where(k == 0, offsets[:-1], units.find(np.maximum(first + k, 1)) + 1) for k in taken.T]
                counted = [characters.count(place) for place in (offsets[:-1], *cuts)]
                raw, outputs = data.tobytes(), []
                for kind, start, low, high, end in zip(form, offsets[:-1], *cuts, offsets[1:]):
                    if kind == "plain":
                        outputs.append(raw[start:end])
                        continue
                    prefix, suffix = prefix_mark + raw[start:low], suffix_mark + raw[high:end]
                    both = prefix + suffix if kind == "psm" else suffix + prefix
                    outputs.append(both + middle_mark + raw[low:high])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(n), pa.array(form.tolist(), pa.string())]
                    + [pa.array(high - low, pa.int64(), mask=plain) for low, high in zip(counted[:-1], counted[1:])]
                    + [pa.array(outputs, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    return run


def fill_in_middle(documents: DataFrame, seed: int = 42, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Each text of ``documents`` (doc_id, text) as training text for filling in a middle part.

    A text is cut at two random borders between its words into prefix, middle and
    suffix, each of which may be empty.  Returns doc_id, n (its words, white
    space at the end included), form, prefix_chars, middle_chars and output:

    * psm: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    * spm: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
    * plain: the text as it is, with null lengths; so are empty texts and those that contain a mark

    ``rearranged`` texts of a hundred are not plain, and ``suffix_first`` of a hundred of
    these are spm.  The choice depends on seed and doc_id alone, so repeated rows come
    out alike and rows without doc_id share one choice.  A null text is empty, an
    empty table gives no rows, other columns are left out.
    """
    docs = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return docs.mapInArrow(
        _rearrange(seed, rearranged, suffix_first),
        "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string",
    )


def original_text(output: str, form: str) -> Column:
    """The text that :func:`fill_in_middle` made the column ``output`` of."""

    def part(text: Column, mark: str, number: int) -> Column:
        return F.split_part(text, F.lit(mark), F.lit(number))

    both, middle = part(F.col(output), MIDDLE, 1), part(F.col(output), MIDDLE, 2)
    prefix_first = F.concat(part(part(both, SUFFIX, 1), PREFIX, 2), middle, part(both, SUFFIX, 2))
    suffix_first = F.concat(part(both, PREFIX, 2), middle, part(part(both, PREFIX, 1), SUFFIX, 2))
    return F.when(F.col(form) == "psm", prefix_first).when(F.col(form) == "spm", suffix_first).otherwise(F.col(output))


def rearranged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forms, lengths and digests of all rearranged ``documents``, and digests of the texts rebuilt from them."""
    made = fill_in_middle(spark.read.parquet(os.path.join(source_dir, "documents.parquet")))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(original_text("output", "form").cast("binary"), 256).alias("restored_sha256"),
    )
