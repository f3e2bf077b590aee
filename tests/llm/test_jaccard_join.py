"""Near duplicates against a comparison of all pairs, on texts made up for the test."""

import random

import numpy as np

from stayflow.llm.components import connected_components
from stayflow.llm.jaccard_join import _prefixes, _recurring_marks, drop_near_duplicates, group_near_duplicates

WORDS = [f"w{i}" for i in range(400)]


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """(size, smallest id reachable) of each row, by comparing all pairs."""
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(i for (i, _), h in zip(rows, group) if h == g) for g in group}
    return sorted((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group))


def corpus():
    rng = random.Random(5)
    common = " ".join(rng.choices(WORDS, k=30))  # a passage that many documents share
    rows = []
    for base in range(12):
        text = rng.choices(WORDS, k=rng.choice([7, 60, 150]))
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(text)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            rows.append((len(rows) * 7 % 101, " ".join(copy)))
    rows += [(200 + i, common + " " + " ".join(rng.choices(WORDS, k=i))) for i in range(25)]
    rows += [(300, None), (301, ""), (302, " \n"), (303, "One two"), (304, "one\tTWO"), (305, "one two three"), (306, "É a b c d e"), (307, "é a b c d e")]
    rows += [(400, "same text here for a repeated row"), (400, "same text here for a repeated row")]
    rows.append((500, " ".join(rng.choices(WORDS, k=30_000))))
    return rows


def test_groups_equal_a_comparison_of_all_pairs(texts):
    rows = corpus()
    got = sorted(tuple(r) for r in group_near_duplicates(texts(rows)).collect())
    assert got == expected(rows)


def test_one_document_of_each_group_stays_with_its_columns(texts):
    rows = corpus()
    documents = texts(rows)
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({i for i, _, least in expected(rows) if i == least})


def test_an_empty_table_gives_no_rows(texts):
    assert group_near_duplicates(texts([(1, "a")]).where("doc_id > 1")).count() == 0


def test_components_of_chains_and_repeated_links(spark):
    links = spark.createDataFrame([(9, 8), (8, 7), (7, 6), (6, 5), (5, 4), (2, 1), (1, 2), (3, 3), (None, 1)], "a int, b int")
    assert sorted(tuple(r) for r in connected_components(links).collect()) == [(1, 1), (2, 1), (4, 4), (5, 4), (6, 4), (7, 4), (8, 4), (9, 4)]


def test_only_shingles_that_recur_are_joined_with_their_nodes(spark, texts):
    rng = random.Random(3)
    alone = [" ".join(f"{i}-{rng.random()}" for _ in range(200)) for i in range(20)]
    copied = " ".join(f"copied{i}" for i in range(200))
    documents = texts(list(enumerate([*alone, copied + " one", copied + " two"]))).selectExpr("text AS _text")
    frequent = spark.sparkContext.broadcast((np.zeros(0, np.uint64), np.zeros(0, np.int64)))
    marks = spark.sparkContext.broadcast(_recurring_marks(documents, 5, 80, frequent))
    rows = documents.mapInArrow(_prefixes(5, 80, frequent, marks), "shingle bigint, node binary, size bigint, matches bigint, ahead bigint, own bigint").collect()
    assert len({r.node for r in rows}) == 2 and len(rows) == 2 * len({r.shingle for r in rows}) > 0
