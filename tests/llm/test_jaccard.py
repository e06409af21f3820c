"""The near-duplicate join against a comparison of all pairs."""

import random

import pytest

from tillroll.llm.components import connected_components
from tillroll.llm.jaccard import near_duplicates

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text, width):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return set()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}


def expected(rows, width, percent):
    sets = {doc: shingles(text, width) for doc, text in rows}
    group, links = {doc: doc for doc in sets}, dict.fromkeys(sets, 0)
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {doc: (len(sets[doc]), group[doc], links[doc]) for doc in sets}


@pytest.fixture()
def rows(prose):
    rng = random.Random(5)
    out = []
    for family in range(12):
        words = prose(rng.choice([8, 30, 120, 400]), family).split()
        for _ in range(rng.choice([1, 3, 9])):
            copy = list(words)
            for _ in range(rng.randrange(0, max(2, len(words) // 30))):
                copy[rng.randrange(len(copy))] = "changed"
            out.append(" ".join(copy))
    # Empty, blank, short, repeated, very long and non-ASCII texts.
    out += [None, "", " \n", "one", "ONE", "one two", "One\tTwo", "é É", " a b c", "x" * 50_000, prose(20_000, 99)]
    out += [prose(20_000, 99) + " end"] + [prose(50, 1)] * 5
    rng.shuffle(out)
    return [(3 * i + 7, text) for i, text in enumerate(out)]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_equals_comparison_of_all_pairs(spark, rows, width, percent):
    df = spark.createDataFrame([(d, t, "clash") for d, t in rows], SCHEMA).repartition(3)
    found = near_duplicates(df, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == expected(rows, width, percent)
    assert len(found) == len(rows)


def test_large_clusters_are_compared_in_blocks(spark, rows, monkeypatch):
    monkeypatch.setattr("tillroll.llm.jaccard.BLOCK_SHINGLES", 300)
    found = near_duplicates(spark.createDataFrame([(d, t, "") for d, t in rows], SCHEMA), 3, 90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == expected(rows, 3, 90)


def test_rows_without_an_id_follow_their_copies(spark):
    df = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (None, "alone here"), (None, None), (4, "a b c d")], "doc_id long, text string")
    found = sorted(map(tuple, near_duplicates(df).collect()), key=str)
    assert found == [(4, 1, 4, 2), (4, 1, 4, 2), (None, 0, None, 0), (None, 1, 4, 2), (None, 1, None, 0)]


def test_repeated_rows_and_shared_ids(spark, prose):
    """A row given twice and a near copy have two links each; another text under the same id has none."""
    near = prose(60, 1) + " end"
    rows = [(3, prose(60, 1)), (3, prose(60, 1)), (5, near), (3, prose(60, 2)), (None, prose(60, 3) + " end"), (None, prose(60, 3))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(tuple, found), key=str) == [
        (3, 56, 3, 0), (3, 56, 3, 2), (3, 56, 3, 2), (5, 57, 3, 2), (None, 56, None, 1), (None, 57, None, 1)
    ]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(0, 40)] + [(7, None), (200, 200)]
    df = spark.createDataFrame(links, "a long, b long").repartition(4)
    found = {r.node: r.root for r in connected_components(df, "a", "b").collect()}
    assert found == {i: 0 for i in range(61)} | {100 + i: 100 for i in range(40)}
