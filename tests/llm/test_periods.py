"""Repeats in texts against a search over all periods."""

import hashlib
import random
from fractions import Fraction

import numpy as np

from tillroll.llm import periods


def runs_by_trial(words, min_words, times):
    """Every stretch with a fixed period that can't be continued, by comparing the text with itself at each distance."""
    found = {}
    for period in range(1, len(words) // times + 1):
        place = 0
        while place + period < len(words):
            start = place
            while place + period < len(words) and words[place] == words[place + period]:
                place += 1
            if place - start + period >= max(min_words, times * period):
                found.setdefault((start, place - start + period), period)
            place += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def circling_words(rng):
    words = [rng.choice([b"a", b"b", b"c"][: rng.randint(1, 3)]) for _ in range(rng.randint(0, 60))]
    if words and rng.random() < 0.6:
        first, period = rng.randrange(len(words)), rng.randint(1, 6)
        words = [w if i < first else words[min(len(words) - 1, first + (i - first) % period)] for i, w in enumerate(words)]
    return words


def test_runs_equal_those_found_by_trial():
    rng = random.Random(3)
    for _ in range(800):
        texts = [circling_words(rng) for _ in range(rng.randint(1, 4))]
        for min_words, times in [(24, 3), (6, 3), (4, 2), (10, 4)]:
            assert periods.text_runs(texts, min_words, times) == [runs_by_trial(t, min_words, times) for t in texts]


def test_long_runs_and_many_copies_of_a_line_stay_fast():
    assert periods.text_runs([[b"x"] * 100_000]) == [[(0, 100_000, 1)]]
    line = [str(i).encode() for i in range(20)]
    # Each copy follows another word, so no copies make a run.
    assert periods.text_runs([[w for i in range(3000) for w in (str(-i).encode(), *line)]]) == [[]]


def test_documents_lose_all_but_the_first_period(spark, prose):
    chorus = " ".join(f"w{i}" for i in range(9))
    rows = [
        (1, f"begin\n{chorus}  {chorus}\t{chorus} end", "clash"),
        (2, prose(2000, 1), None),
        (3, None, "clash"),
        (4, " \n\t ", "clash"),
        (1, f"begin\n{chorus}  {chorus}\t{chorus} end", "clash"),
        (None, "é " * 30 + " ", None),
        (6, "a " * 24 + "b c d " * 12, None),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(2)
    found = {r.doc_id: r for r in periods.collapse_repeats(documents).collect()}
    assert periods.collapse_repeats(documents).count() == len(rows)
    assert (found[1].collapsed, found[1].n_words, found[1].runs) == (f"begin {chorus} end", 29, [(1, 27, 9)])
    assert found[2].collapsed == " ".join(prose(2000, 1).split()) and found[2].strongest is None
    assert found[3].collapsed == found[4].collapsed == "" and found[3].runs == []
    assert found[None].collapsed == "é  "
    assert found[6].runs == [(0, 24, 1), (24, 36, 3)] and found[6].strongest == (0, 24, 1) and found[6].collapsed == "a b c d"
    assert periods.collapse_repeats(documents.limit(0)).collect() == []


def test_digests_follow_from_the_runs(spark):
    documents = spark.createDataFrame([(1, "x y " * 20), (2, None)], "doc_id long, text string")
    one, two = sorted(periods.run_digests(documents).collect())
    assert one[1:6] == (1, 0, 40, 2, 20_000) and two[1:6] == (0, None, None, None, None)
    assert one.runs_sha256 == hashlib.sha256(b"0,40,2\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"x y").hexdigest()
    assert two.runs_sha256 == two.collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_strongest_run_is_chosen_by_exact_fraction():
    # 1000001 / 3 and 333334 / 1 differ by less than a millionth of their size.
    assert max([(0, 1_000_001, 3), (5, 333_334, 1)], key=lambda r: Fraction(r[1], r[2])) == (5, 333_334, 1)
    assert np.isclose(1_000_001 / 3, 333_334, rtol=1e-5)
