"""Reject texts that a language's tokenizers cut in unusual ways, or that repeat themselves."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmacdm.llm.store import stored
from pharmacdm.llm.tokens import _encoding
from pharmacdm.llm.words import NON_SPACE, find_words, hash_shingles, hash_spans, mix, text_buffers, text_slices

#: Fewest words of a text, and the most words in a hundred that may stand in repeated windows.
FEWEST_WORDS, MOST_REPEATED = 20, 30
#: Words of a window.
WINDOW = 8
#: A measure may lie this many spreads from the median of its language.
WIDTH = 3.5
#: Measures with bands, and the least spread of each.
MEASURES = {"chars_per_piece": 0.03, "chars_per_merge": 0.03, "byte_share": 0.01, "token_entropy": 0.1}

#: Scripts by the first byte of a letter in UTF-8; both ends of a range belong to it.
SCRIPTS = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xC9)],
    "greek": [(0xCE, 0xCF)],
    "cyrillic": [(0xD0, 0xD3)],
    "hebrew": [(0xD6, 0xD7)],
    "arabic": [(0xD8, 0xDB)],
    "south_asian": [(0xE0, 0xE0)],
    "east_asian": [(0xE3, 0xE9)],
    "hangul": [(0xEA, 0xED)],
}
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_MOST_KEPT = 2_000_000


class WordPieces:
    """How two vocabularies cut words; each word is cut once and remembered.

    ``pieces`` names a sentencepiece model with byte fallback, ``merges`` the JSON file of a
    byte-level BPE tokenizer.
    """

    def __init__(self, pieces: str, merges: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self.encoding, _ = _encoding(merges)
        self._forget()

    def _forget(self) -> None:
        self.known, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ends, self.ids, self.merged = np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        cut = self.model.encode(words, num_threads=1)
        lengths = np.fromiter(map(len, cut), np.int64, len(cut))
        slots = len(self.merged) + np.arange(len(cut))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(lengths)))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(cut), np.int64, int(lengths.sum()))))
        merged = np.fromiter((len(self.encoding.encode_ordinary(" " + word)) for word in words), np.int64, len(words))
        self.merged = np.concatenate((self.merged, merged))
        at = np.searchsorted(self.known, hashes)
        self.known, self.slots = np.insert(self.known, at, hashes), np.insert(self.slots, at, slots)

    def cut(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The piece ids of all words in order, and for each word its number of pieces and of merges."""
        distinct, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > _MOST_KEPT:
            self._forget()
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            raw = data.tobytes()
            self._learn(distinct[new], [raw[starts[i] : ends[i]].decode() for i in sample[new]])
        slots = self.slots[np.searchsorted(self.known, distinct)][which]
        lengths = self.ends[slots + 1] - self.ends[slots]
        total = np.concatenate(([0], np.cumsum(lengths)))
        return self.ids[np.arange(total[-1]) + np.repeat(self.ends[slots] - total[:-1], lengths)], lengths, self.merged[slots]


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each text's values, which begin at ``first``."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[first])


def _entropy(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Bits for each token of a text if its tokens were coded by their frequency in it."""
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    keys, times = np.unique(text << 32 | ids, return_counts=True)
    used = np.bincount(keys >> 32, times * np.log2(times), len(counts))
    n = np.maximum(counts, 1)
    return np.log2(n) - used / n


def _repeated(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item whether its text has an equal one, and whether an equal one stands before it."""
    keys = mix(hashes + mix(text.astype(np.uint64) + np.uint64(1)))
    _, first, which, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return times[which] > 1, first[which] < np.arange(len(keys))


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """For each text its lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate((offsets[:-1], breaks + 1))
    text = np.concatenate((np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, side="right") - 1))
    ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, starts)], offsets[text + 1])
    worded = np.searchsorted(word_starts, starts) < np.searchsorted(word_starts, ends)
    order = np.argsort(starts[worded], kind="stable")
    starts, ends, text = (column[worded][order] for column in (starts, ends, text))
    _, again = _repeated(hash_spans(data, starts, ends), text)
    return np.bincount(text[again], minlength=len(offsets) - 1)


def _repeated_words(hashes: np.ndarray, first_word: np.ndarray) -> np.ndarray:
    """For each text its words in windows that stand in it twice or more."""
    windows, first = hash_shingles(hashes, first_word, WINDOW)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    twice, _ = _repeated(windows, text)
    at = np.flatnonzero(twice) + (first_word[:-1] - first[:-1])[text[twice]]
    steps = np.bincount(at, minlength=len(hashes) + WINDOW + 1) - np.bincount(at + WINDOW, minlength=len(hashes) + WINDOW + 1)
    return _sums(np.cumsum(steps)[: len(hashes)] > 0, first_word)


def _scripts(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The script of most letters of each text, ``other`` if it has none."""
    counts = []
    for ranges in SCRIPTS.values():
        table = np.zeros(256, bool)
        for low, high in ranges:
            table[low : high + 1] = True
        counts.append(_sums(table[data], offsets))
    counts = np.array(counts)
    names = np.array([*SCRIPTS, "other"])
    return names[np.where(counts.max(axis=0) > 0, counts.argmax(axis=0), len(SCRIPTS))].tolist()


_MEASURED = (
    "script string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_pieces bigint, chars_per_piece double, chars_per_merge double, byte_share double, token_entropy double"
)


def _measure(pieces: str, merges: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = WordPieces(pieces, merges)
        for batch in batches:
            for rows in text_slices(batch.column("text")):
                part = batch.slice(rows.start, rows.stop - rows.start)
                texts = part.column("text")
                data, offsets = text_buffers(texts)
                data, starts, ends, first_word = find_words(texts, NON_SPACE, fold=False)
                hashes = hash_spans(data, starts, ends)
                ids, lengths, merged = vocabularies.cut(data, starts, ends, hashes)
                word_chars = _sums(NON_SPACE[data] & _STARTS_CHARACTER[data], offsets)
                first_piece = np.concatenate(([0], np.cumsum(lengths)))[first_word]
                n_pieces = np.diff(first_piece)
                some = np.maximum(n_pieces, 1)
                columns = [
                    _scripts(data, offsets), np.diff(first_word), word_chars, _sums(_SYMBOL[data], offsets),
                    _repeated_lines(data, offsets, starts), _repeated_words(hashes, first_word),
                    n_pieces, word_chars / some, word_chars / np.maximum(_sums(merged, first_word), 1),
                    _sums(vocabularies.is_byte[ids], first_piece) / some, _entropy(ids, first_piece),
                ]
                part = part.drop_columns(["text"])
                names = [field.split()[0] for field in _MEASURED.split(", ")]
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, columns)], names=[*part.schema.names, *names])

    return run


def measure_texts(documents: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """Counts and tokenizer measures of each text of ``documents`` (doc_id, text and, if there is one, lang).

    Words are what stands between ASCII white space.  Returns doc_id, lang,
    script, n_words and word_chars (their characters); n_symbols (characters of
    ``#*$%&|<>``); n_dup_lines (lines with a word that equal an earlier line);
    n_repeat_words (words in 8-word windows that stand in the text twice or more);
    n_pieces and chars_per_piece by the first vocabulary, chars_per_merge by
    the second; byte_share, the pieces that are single bytes for want of a better
    one; token_entropy in bits.  A null text is empty and all its counts are 0.
    ``vocabulary_dir`` holds piece_bpe_32k.model and byte_bpe_50k.json and defaults to TOKENIZER_DIR.
    """
    folder = vocabulary_dir or os.environ["TOKENIZER_DIR"]
    lang = F.col("lang") if "lang" in documents.columns else F.lit(None)
    docs = documents.select(F.col("doc_id").cast("bigint"), lang.cast("string").alias("lang"), F.col("text").cast("string"))
    paths = (os.path.join(folder, name) for name in ("piece_bpe_32k.model", "byte_bpe_50k.json"))
    return docs.mapInArrow(_measure(*paths), f"doc_id bigint, lang string, {_MEASURED}")


def _base_failed() -> Column:
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def measure_bands(measured: DataFrame) -> DataFrame:
    """The range that each measure of :func:`measure_texts` may have, for each language and length class.

    The language is ``lang``, or the script where that is null.  A length class
    holds texts with up to twice as many pieces as its shortest, since short texts vary more.  A range is the
    median and WIDTH spreads on both sides; the spread comes from the quartiles and is taken wider
    where few texts tell it.  All texts count that pass the rules on length and repetition, equal ones once.
    Returns language, length_class and a struct of low and high for each measure.
    """
    usual = measured.filter(~_base_failed()).select(*_group(), "n_words", "word_chars", *MEASURES).distinct()
    usual = usual.withColumn("length_class", F.explode(F.sequence(F.col("length_class") - 1, F.col("length_class") + 1)))
    quartiles = [F.percentile_approx(name, [0.25, 0.5, 0.75], 10_000).alias(name) for name in MEASURES]
    found = usual.groupBy("language", "length_class").agg(F.count("*").alias("texts"), *quartiles)

    def band(name: str, least: float) -> Column:
        low, middle, high = (F.col(name)[i] for i in range(3))
        reach = WIDTH * F.greatest((high - low) / 1.349, F.lit(least)) * (1 + 1 / F.sqrt("texts"))
        return F.struct((middle - reach).alias("low"), (middle + reach).alias("high")).alias(f"{name}_band")

    return found.select("language", "length_class", *(band(*measure) for measure in MEASURES.items()))


def _group() -> list[Column]:
    length_class = F.floor(F.log2(F.greatest(F.col("n_pieces"), F.lit(1)).cast("double"))).cast("int")
    return [F.coalesce("lang", "script").alias("language"), length_class.alias("length_class")]


def judge_texts(documents: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """Which texts of ``documents`` (doc_id, text and, if there is one, lang) are worth keeping.

    Returns the columns of :func:`measure_texts` with base_failed (fewer than 20
    words, or over 30% of them in repeated windows), kept, and rejected_by: the
    measures outside the bands of :func:`measure_bands`.  A text is kept if it passes both.
    Repeated rows are judged alike, null and empty texts fail, an empty table gives no rows.
    """
    measured = stored(measure_texts(documents, vocabulary_dir), "measures")
    bands = measure_bands(measured)
    judged = measured.select("*", *_group(), _base_failed().alias("base_failed")).join(bands, ["language", "length_class"], "left")
    outside = [F.when(~F.col(name).between(F.col(f"{name}_band.low"), F.col(f"{name}_band.high")), F.lit(name)) for name in MEASURES]
    judged = judged.withColumn("rejected_by", F.array_compact(F.array(*outside)))
    return judged.select(*measured.columns, "base_failed", "rejected_by", (~F.col("base_failed") & (F.size("rejected_by") == 0)).alias("kept"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of all ``documents``."""
    return judge_texts(spark.read.parquet(os.path.join(source_dir, "documents.parquet"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *MEASURES, "rejected_by"
    )
