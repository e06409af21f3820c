"""Stretches of words that repeat with a fixed period, and texts without the repeats.

A run is a stretch whose words q places apart are equal, which no neighbouring
word continues. Its start and the place one period later begin with the same
phrase, have different words before and different words after it: a maximal
pair. Such pairs are read off the tree of phrases that places share.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.textbytes import slices

MIN_WORDS = 24
MIN_TIMES = 3

SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
    "strongest struct<start: long, length: long, period: long>, collapsed binary"
)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def phrase_ranks(codes: np.ndarray, least: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Ranks of all places by the 1, 2, 4, ... words from there on, and the places to compare.

    Places have equal ranks at a level when those words are equal; only places
    that still share theirs are sorted again. The last level tells all apart.
    The second result are the places that share about `least` words or more
    with another, sorted by what follows.
    """
    n = len(codes)
    places, keys, old = np.arange(n), codes.astype(np.int64), np.zeros(n, np.int64)
    rank, levels, reach, shared = np.zeros(n + 1, np.int64), [], 0, None
    rank[n] = -1
    while len(places):
        order = np.argsort(keys, kind="stable")
        places, keys, old = places[order], keys[order], old[order]
        at = np.arange(len(places))
        changed = np.append(True, keys[1:] != keys[:-1])
        group = np.maximum.accumulate(np.where(changed, at, 0))
        old_group = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), at, 0))
        rank = rank.copy()
        rank[places] = old + group - old_group
        levels.append(rank.astype(np.int32))
        alone = changed & np.append(changed[1:], True)
        places = places[~alone]
        reach = 2 * reach or 1
        if shared is None and 2 * reach > least:
            shared = places
        old = rank[places]
        keys = old * (n + 1) + rank[np.minimum(places + reach, n)] + 1
    shared = places if shared is None else shared
    return levels, shared[np.argsort(rank[shared])]


def shared_words(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the phrases from places a and b have in common."""
    found, last = np.zeros(len(a), np.int64), len(levels[0]) - 1
    for level in reversed(range(len(levels))):
        rank = levels[level]
        x, y = np.minimum(a + found, last), np.minimum(b + found, last)
        found += ((rank[x] == rank[y]) & (x < last) & (y < last)).astype(np.int64) << level
    return found


class SharedPhrase:
    """The places where one phrase starts, sorted, also by the word before it."""

    def __init__(self, place: int, before: int):
        self.places = [place]
        self.by_word_before = {before: [place]}

    def pairs(self, other: SharedPhrase, reach: int, before: list[int]) -> Iterator[tuple[int, int]]:
        """Places of both phrases at most `reach` apart with different words before them."""
        for word, places in other.by_word_before.items():
            alike = self.by_word_before.get(word, ())
            for place in places:
                low, high = bisect_left(self.places, place - reach), bisect_right(self.places, place + reach)
                if low == high:
                    continue
                wanted = high - low - (bisect_right(alike, place + reach) - bisect_left(alike, place - reach))
                if wanted == 1 and before[self.places[low]] != word:
                    # Places this close lie one period apart each, and only the first can have another word before it.
                    yield self.places[low], place
                elif wanted:
                    yield from ((near, place) for near in self.places[low:high] if before[near] != word)

    def add(self, other: SharedPhrase) -> None:
        for place in other.places:
            insort(self.places, place)
        for word, places in other.by_word_before.items():
            own = self.by_word_before.setdefault(word, [])
            for place in places:
                insort(own, place)


def find_runs(codes: np.ndarray, before: list[int], min_words: int = MIN_WORDS, times: int = MIN_TIMES) -> dict[tuple[int, int], int]:
    """Smallest period of each run by its (start, length).

    `codes` numbers the words, `before` holds each place's previous word, a
    negative number at the start of a text. Texts must not share numbers, so
    no run leaves its text. Runs have `min_words` or more and hold their
    period `times` times or more, at least twice.
    """
    least = max(1, -(-min_words * (times - 1) // times))
    levels, places = phrase_ranks(codes, least)
    runs: dict[tuple[int, int], int] = {}
    if not len(places):
        return runs
    depths = np.append(shared_words(levels, places[:-1], places[1:]), 0)
    # From the leaves up: a phrase is complete when the next place shares fewer words than its places do.
    waiting: list[tuple[int, SharedPhrase]] = []
    for place, depth in zip(places.tolist(), depths.tolist(), strict=True):
        if depth < least and not waiting:
            continue
        phrase = SharedPhrase(place, before[place])
        while waiting and waiting[-1][0] >= depth:
            shared, large = waiting.pop()
            small = phrase
            if len(large.places) < len(small.places):
                large, small = small, large
            for a, b in large.pairs(small, shared // (times - 1), before):
                start, period = min(a, b), abs(a - b)
                if period + shared >= min_words:
                    run = start, period + shared
                    runs[run] = min(period, runs.get(run, period))
            large.add(small)
            phrase = large
        if depth >= least:
            waiting.append((depth, phrase))
    return runs


def text_runs(texts: list[list[bytes]], min_words: int = MIN_WORDS, times: int = MIN_TIMES) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of each text's words, by start, then period."""
    codes, before, starts = [], [], [0]
    for words in texts:
        known: dict[bytes, int] = {}
        base = len(codes)
        codes += [base + known.setdefault(word, len(known)) for word in words]
        if words:
            before += [-1, *codes[base:-1]]
        starts.append(len(codes))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, length), period in find_runs(np.array(codes, np.int64), before, min_words, times).items():
        text = bisect_right(starts, start) - 1
        runs[text].append((start - starts[text], length, period))
    return [sorted(found, key=lambda run: (run[0], run[2])) for found in runs]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words outside runs and those of each run's first period, where no other run repeats them."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept).tolist()]


def collapse_repeats(documents: DataFrame, min_words: int = MIN_WORDS, times: int = MIN_TIMES) -> DataFrame:
    """Finds each text's runs and drops all but their first period.

    Takes doc_id and text; other columns are ignored. Words are separated by
    ASCII white space and compare exactly. Returns per row doc_id, n_words,
    runs (start, length and period in words, by start, then period), strongest
    (the run that holds its period most often; ties to the first start, then
    the shorter period; NULL without runs) and collapsed (the words left,
    joined by one space). A NULL or blank text has no words and no runs.
    Repeated rows are each returned.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in batch.column(1).to_pylist()]
            for low, high in slices(texts):
                words = [text.split() for text in texts[low:high]]
                runs = text_runs(words, min_words, times)
                # Runs come by start and period, and max() keeps the first of equals; the fractions are exact.
                strongest = [max(found, key=lambda run: Fraction(run[1], run[2]), default=None) for found in runs]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(low, high - low),
                        pa.array([len(w) for w in words], pa.int64()),
                        pa.array([[_named(r) for r in found] for found in runs], pa.list_(_RUN)),
                        pa.array([_named(r) for r in strongest], _RUN),
                        pa.array([b" ".join(without_repeats(w, r)) for w, r in zip(words, runs, strict=True)], pa.binary()),
                    ],
                    ["doc_id", "n_words", "runs", "strongest", "collapsed"],
                )

    found = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(find, SCHEMA)
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def _named(run: tuple[int, int, int] | None) -> dict[str, int] | None:
    return run and dict(zip(("start", "length", "period"), run, strict=True))


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest one, and checksums of all runs and of the collapsed text."""
    found = collapse_repeats(documents)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.start",
        "strongest.length",
        "strongest.period",
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
