"""Near-duplicate groups against brute force."""

import random

from pharmacdm.llm import near_duplicates
from pharmacdm.llm.near_duplicates import near_duplicate_groups


def _sets(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    sets = {i: _sets(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return sorted((i, len(sets[i]), group[i]) for i in sets)


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    base = [" ".join(f"w{rng.randrange(5000)}" for _ in range(n)) for n in (3, 40, 120, 400)]
    rows = [(0, None), (1, ""), (2, " \n "), (3, "one two"), (4, "ONE  two")]
    for text in base:
        for edits in (0, 0, 1, 2, 4, 8, 20):
            words = text.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = f"x{rng.randrange(5000)}"
            rows.append((len(rows), " ".join(words)))
    docs = spark.createDataFrame([(i, t, 9) for i, t in rows], "doc_id bigint, text string, component_id int")
    assert sorted(map(tuple, near_duplicate_groups(docs).collect())) == _expected(rows)


def test_texts_that_share_only_common_wording(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL", 50)
    rng = random.Random(8)
    wording = " ".join(f"w{n}" for n in range(100))
    rows = [(i, f"{wording} end{i}") for i in range(80)]
    rows += [(i, f"{wording} " + " ".join(f"x{rng.randrange(10**9)}" for _ in range(30))) for i in range(80, 480)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(found) == 480 and {r.component_id for r in found} == {0}


def test_pairs_among_many_texts_with_a_common_line(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL", 20)
    rng = random.Random(4)
    rows = []
    for _ in range(60):
        words = [f"x{rng.randrange(10**9)}" for _ in range(12)]
        for end in ("", " more", " and more"):
            rows.append((len(rows), "this line stands in very many of all these texts " + " ".join(words) + end))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, found)) == _expected(rows)


def test_empty_table_and_row_without_id(spark):
    schema = "doc_id bigint, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    found = near_duplicate_groups(spark.createDataFrame([(None, "a b c d e f"), (7, "a b c d e f")], schema)).collect()
    assert sorted(map(tuple, found), key=str) == [(7, 2, 7), (None, 2, None)]
