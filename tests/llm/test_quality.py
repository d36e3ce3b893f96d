"""Counts of the quality rules against a plain version, and what the bands reject."""

import os
import random
import re
from collections import Counter
from math import isclose, log2

import sentencepiece
from pyspark.sql import functions as F

from pharmacdm.llm.quality import document_quality, judge_texts, measure_texts

SPACE = r"[^\x20\x09-\x0D]+"


def _counts(text):
    words = re.findall(SPACE, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(SPACE, line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {j for i, window in enumerate(windows) if times[window] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_a_plain_version(spark):
    rng = random.Random(5)
    # Made up for the test: few different words, so that lines and windows repeat.
    words = ["a", "b", "A", "#é", "$$", "語", "\x1c", "\xa0"]
    texts = [None, "", "\n\n", "x\n", "\nx\nx", "a b c\na b c\n a b c", "one " * 300_000, "a\n" * 5]
    texts += ["".join(rng.choice(words[: rng.choice((2, 8))]) + rng.choice(" \n\t") * rng.randrange(1, 3) for _ in range(rng.randrange(40))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, n_words int")
    found = {r.doc_id: r for r in measure_texts(docs).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(text), repr(text)[:200]


def test_token_measures(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = "Tokenizers cut rare words 𐍈𐍈 into bytes, and common words not at all; rare words"
    row = measure_texts(spark.createDataFrame([(1, text), (2, "привет мир")], "doc_id bigint, text string")).collect()[0]
    ids = [i for word in text.split() for i in model.encode(word)]
    n = len(ids)
    assert row.n_pieces == n and isclose(row.chars_per_piece, len("".join(text.split())) / n)
    assert isclose(row.byte_share, sum(map(model.is_byte, ids)) / n) and row.byte_share > 0
    assert isclose(row.token_entropy, -sum(k / n * log2(k / n) for k in Counter(ids).values()))
    assert row.script == "latin"


def test_bands_reject_foreign_wording_and_keep_the_usual(spark):
    rng = random.Random(1)
    usual = [" ".join(rng.choices("the of patient reported dose after reaction with days was and drug treatment".split(), k=120)) for _ in range(300)]
    noise = [" ".join("".join(rng.choices("qxzj#%kv0", k=7)) for _ in range(30)) for _ in range(5)]
    rows = [(i, t, "en" if i % 3 else None) for i, t in enumerate(usual + noise + usual[:1] * 200)] + [(None, None, None)]
    judged = judge_texts(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()
    assert len(judged) == len(rows) and not any(r.kept for r in judged if r.doc_id is None or 300 <= r.doc_id < 305)
    clean = [r for r in judged if r.doc_id is not None and not 300 <= r.doc_id < 305 and not r.base_failed]
    assert len(clean) > 300 and sum(r.kept for r in clean) >= 0.98 * len(clean)
    assert judge_texts(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_labelled_documents(spark, data_dir):
    """Texts labelled good stay, most of those labelled bad go."""
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    judged = document_quality(spark, f"{data_dir}/sf0.1").join(labels, "doc_id")
    good = judged.filter("quality = 1 and not base_failed").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    bad = judged.filter("quality = 0").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    assert good >= 0.98 and bad <= 0.2
