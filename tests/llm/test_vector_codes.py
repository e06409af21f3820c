"""Vector codes against codebooks and distances computed in full."""

import math

import numpy as np
import pytest

from tillroll.llm import vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def test_tree_finds_the_nearest_entry_with_the_lowest_number():
    rng = np.random.default_rng(0)
    for _ in range(150):
        largest = rng.choice([2, 5, 200, 2**28])  # small values give many ties
        entries = rng.integers(-largest, largest, (rng.integers(1, 80), rng.integers(1, 6)))
        queries = np.concatenate([rng.integers(-largest, largest, (40, entries.shape[1])), entries])
        numbers, distances = vector_codes.SplitTree(entries).nearest(queries)
        full = ((queries[:, None] - entries) ** 2).sum(axis=2)
        assert (numbers == full.argmin(axis=1)).all() and (distances == full.min(axis=1)).all()


def test_tree_measures_few_distances(monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.integers(-10_000, 10_000, (8, 4))
    entries = (centres[:, None] + rng.integers(-50, 50, (8, 8, 4))).reshape(-1, 4)
    tree, measured, distances = vector_codes.SplitTree(entries), [], vector_codes.squared_distances
    monkeypatch.setattr(vector_codes, "squared_distances", lambda a, b: measured.append(len(a)) or distances(a, b))
    tree.nearest(entries)
    assert sum(measured) < len(entries) * len(entries) / 2


def codes_in_full(rows, parts, entries, rounds):
    """Codes and errors by comparing every part with every entry in plain whole numbers."""
    rows = sorted(rows)
    whole = [[math.floor(256 * x) for x in vector] for _, vector in rows]
    width = len(whole[0]) // parts
    cut = [[tuple(v[p * width : (p + 1) * width]) for v in whole] for p in range(parts)]
    books = [column[:entries] for column in cut]

    def apart(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))

    def nearest():
        return [[min(range(len(b)), key=lambda e: (apart(v, b[e]), e)) for v in column] for column, b in zip(cut, books, strict=True)]

    for _ in range(rounds):
        for p, chosen in enumerate(nearest()):
            for e in set(chosen):
                own = [v for v, c in zip(cut[p], chosen, strict=True) if c == e]
                books[p][e] = tuple(sum(x) // len(own) for x in zip(*own, strict=True))
    chosen = nearest()
    return {
        row[0]: ("".join(f"{chosen[p][i]:02x}" for p in range(parts)), sum(apart(cut[p][i], books[p][chosen[p][i]]) for p in range(parts)))
        for i, row in enumerate(rows)
    }, books


def test_codes_equal_those_computed_in_full(spark):
    rng = np.random.default_rng(2)
    good = [(i, rng.standard_normal(8).round(2).tolist()) for i in range(300)]
    good += [(400 + i, good[i][1]) for i in range(50)]
    odd = [None, [], [None] * 8, [math.nan] * 8, [math.inf, *[0.0] * 7], [1.0] * 4, [1e9] * 8]
    rows = [(i, v, i % 3 or None, "clash") for i, v in good] + [(1000 + i, v, 1, None) for i, v in enumerate(odd)]
    codes, books = vector_codes.encode_vectors(spark.createDataFrame(rows, VECTORS).repartition(3), parts=4, entries=20)
    expected, expected_books = codes_in_full(good, 4, 20, 2)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == expected
    assert books.tolist() == [[list(e) for e in b] for b in expected_books]


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(7, [0.5, -0.001], None, None)] * 2, VECTORS)
    codes, books = vector_codes.encode_vectors(one, parts=2)
    assert [tuple(r) for r in codes.collect()] == [(7, None, "0000", 0)] * 2 and books.tolist() == [[[128]] * 2, [[-1]] * 2]
    assert vector_codes.encode_vectors(one.limit(0))[0].collect() == []
    with pytest.raises(ValueError, match="do not divide"):
        vector_codes.encode_vectors(one, parts=16)
