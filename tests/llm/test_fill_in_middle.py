"""Fill-in-the-middle texts against a plain version, and rebuilt."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from pharmacdm.llm.fill_in_middle import fill_in_middle, original_text

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _expected(doc_id, text):
    text = text or ""
    ends = [0] + [m.end() for m in UNIT.finditer(text)]
    n = len(ends) - 1
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return doc_id, n, "plain", None, None, text
    low, high = sorted((ends[h[0] % (n + 1)], ends[h[1] % (n + 1)]))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h[3] % 100 < 80:
        return doc_id, n, "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_equal_a_plain_version_and_can_be_rebuilt(spark):
    rng = random.Random(6)
    # Made up for the test: all kinds of white space, characters of 1 to 4 bytes and unfinished marks.
    alphabet = [*" \t\n\v\f\r\x1c\x00\x7f\x85\xa0", *"ab,<", "é", "語", "😀", "<S", "P>", " ", "  "]
    texts = [None, "", " ", "a", " a ", "a<M>b", "word " * 200_000, "語" * 100_000]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(600)]
    rows = list(enumerate(texts)) + [(None, "one two"), (9, texts[9]), (None, None)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id bigint, text string, output string")
    made = fill_in_middle(docs).withColumn("rebuilt", original_text("output", "form"))
    found = sorted(map(tuple, made.collect()), key=repr)
    assert found == sorted(((*_expected(i, t), t or "") for i, t in rows), key=repr)
    assert {"psm", "spm", "plain"} == {row[2] for row in found}


def test_shares_and_empty_table(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"))
    assert {r.form for r in fill_in_middle(docs, rearranged=100, suffix_first=0).collect()} == {"psm"}
    assert {r.form for r in fill_in_middle(docs, rearranged=0).collect()} == {"plain"}
    assert fill_in_middle(docs.limit(0)).count() == 0
