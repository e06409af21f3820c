"""Document fingerprints from closed syncmers, in Spark's own functions.

A k-mer is WINDOW words in a row, an s-mer INNER words in a row. A k-mer is an
anchor if the smallest hash among its s-mers lies at its first or last place.
Whether it is depends on its own words alone, so an edit moves no anchor
outside the words it touches, and texts that share a passage share its
anchors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import read_source

WINDOW = 5
INNER = 2
KEPT = 64

# A word; in longer runs of characters, such as text written without spaces, every character is one
# until the last 16, so that an edit leaves the words behind it as they are.
WORD = r"[^\x20\x09-\x0D]{1,16}+(?![^\x20\x09-\x0D])|[^\x20\x09-\x0D]"
# Precision of the bounds between ranges of doc_id, the same for tables of any size.
RANGE_ACCURACY = 10_000


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def anchors(text: Column) -> Column:
    """Closed syncmers of a text: array of (position in words, hash).

    A text of few words may hold no syncmer; it then has one anchor for all
    its words. An empty or NULL text has none.
    """

    def of_words(words: Column) -> Column:
        inner = F.transform(
            F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(words) - INNER)),
            lambda i: F.hash(*[F.get(words, i + j) for j in range(INNER)]),
        )
        last = WINDOW - INNER

        def is_anchor(hashes: Column, i: Column) -> Column:
            edge = F.least(F.get(hashes, i), F.get(hashes, i + last))
            return edge <= F.least(*[F.get(hashes, i + j) for j in range(1, last)])

        starts = _let(
            inner, lambda hashes: F.filter(F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: is_anchor(hashes, i))
        )
        found = F.transform(
            starts,
            lambda i: F.struct(i.alias("position"), F.hash(*[F.get(words, i + j) for j in range(WINDOW)]).alias("hash")),
        )
        whole = F.transform(F.slice(words, 1, 1), lambda _: F.struct(F.lit(0).alias("position"), F.hash(words).alias("hash")))
        enough = F.when(F.size(words) >= WINDOW, found)
        return _let(enough, lambda syncmers: F.when(F.size(syncmers) > 0, syncmers).otherwise(whole))

    return _let(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), of_words)


def fingerprint(found: Column) -> Column:
    """An array of anchors as text: position and hash of each in hexadecimal, as one number, joined by commas."""
    return F.array_join(
        F.transform(
            found,
            lambda a: F.hex(F.shiftleft(a["position"].cast("long"), 32).bitwiseOR(a["hash"].cast("long").bitwiseAND(0xFFFFFFFF))),
        ),
        ",",
    )


def fingerprint_anchors(text: Column) -> Column:
    """The array of anchors that a fingerprint's text stands for."""
    numbers = F.transform(F.filter(F.split(text, ","), lambda x: x != ""), lambda x: F.conv(x, 16, 10).cast("long"))
    return F.transform(
        numbers,
        lambda n: F.struct(
            F.shiftright(n, 32).cast("int").alias("position"),
            F.shiftright(F.shiftleft(n, 32), 32).cast("int").alias("hash"),
        ),
    )


def digest(found: Column) -> Column:
    """The KEPT smallest hashes of an array of anchors, in order, as eight hex digits each; a short key for lookups."""
    hashes = F.transform(found, lambda a: a["hash"].bitwiseAND(0x7FFFFFFF))
    smallest = F.slice(F.sort_array(F.array_distinct(hashes)), 1, KEPT)
    return F.array_join(F.transform(smallest, lambda h: F.lower(F.lpad(F.hex(h), 8, "0"))), "")


def _places(n: Column) -> Column:
    """0 to n - 1; empty for 0."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def _longest_in_order(ranks: Column) -> Column:
    """Length of the longest rising subsequence of a permutation of 0 to n - 1.

    A run of neighbours that rise by one is taken whole or not at all, so the
    search goes over runs. It keeps, for each length worth having, the
    smallest rank that a subsequence can end with.
    """

    def of_runs(starts: Column) -> Column:
        runs = F.transform(
            starts,
            lambda at, k: F.struct(
                F.get(ranks, at).alias("rank"), (F.coalesce(F.get(starts, k + 1), F.size(ranks)) - at).alias("length")
            ),
        )

        def extend(ends: Column, run: Column) -> Column:
            before = F.array_max(F.transform(F.filter(ends, lambda e: e["rank"] < run["rank"]), lambda e: e["length"]))
            return _let(
                F.struct(run["rank"].alias("rank"), (F.coalesce(before, F.lit(0)) + run["length"]).alias("length")),
                lambda new: F.array_append(
                    F.filter(ends, lambda e: (e["rank"] < new["rank"]) | (e["length"] > new["length"])), new
                ),
            )

        none = F.array().cast("array<struct<rank:int,length:int>>")
        longest = F.aggregate(runs, none, extend, lambda ends: F.array_max(F.transform(ends, lambda e: e["length"])))
        return F.when(F.size(starts) < 2, F.size(ranks)).otherwise(longest)

    breaks = F.filter(_places(F.size(ranks)), lambda i: (i == 0) | (F.get(ranks, i) != F.get(ranks, i - 1) + 1))
    return _let(breaks, of_runs)


def likeness(left: Column, right: Column) -> Column:
    """Share of anchors that two texts have in common in the same order, from 0 to 1, by their arrays of anchors.

    An anchor that a text repeats counts once, at its first place. Two texts
    without anchors are alike.
    """
    low = (1 << 31) - 1

    # One number per anchor: hash, side and place. The left's places count down, so that in sorted
    # order the first place of a hash on the left is next to its first place on the right.
    def keys(found: Column, place: Callable[[Column], Column]) -> Column:
        return F.transform(found, lambda a: F.shiftleft(a["hash"].cast("long"), 32).bitwiseOR(place(a["position"]).cast("long")))

    both = F.sort_array(F.concat(keys(left, lambda p: low - p), keys(right, lambda p: F.lit(1 << 31) + p)))

    def compare(both: Column) -> Column:
        def same_hash(i: Column, j: Column) -> Column:
            return F.shiftright(F.get(both, i), 32) == F.shiftright(F.get(both, j), 32)

        def on_right(i: Column) -> Column:
            return F.get(both, i).bitwiseAND(1 << 31) != 0

        meet = F.filter(_places(F.size(both) - 1), lambda i: same_hash(i, i + 1) & ~on_right(i) & on_right(i + 1))
        pairs = F.transform(
            meet,
            lambda i: F.shiftleft(low - F.get(both, i).bitwiseAND(low), 32).bitwiseOR(F.get(both, i + 1).bitwiseAND(low)),
        )
        by_right = F.transform(F.sort_array(pairs), lambda p, i: F.shiftleft(p.bitwiseAND(low), 32).bitwiseOR(i.cast("long")))
        ranks = F.transform(F.sort_array(by_right), lambda p: p.bitwiseAND(low).cast("int"))
        all_hashes = F.size(F.array_distinct(F.transform(both, lambda x: F.shiftright(x, 32))))
        # Common hashes that are out of order count once for each side.
        return _let(ranks, lambda r: _let(_longest_in_order(r), lambda n: n / (all_hashes + F.size(r) - n)))

    return F.when(F.size(left) + F.size(right) == 0, 1.0).otherwise(_let(both, compare)).cast("double")


def _place(cuts: list[int], key: Column) -> Column:
    """How many of the ascending cuts are smaller than the key, by binary search."""
    steps = [1 << k for k in reversed(range(len(cuts).bit_length()))]
    array = F.lit(cuts).cast("array<long>")
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda at, step: F.when(F.coalesce(F.get(array, at + step - 1) < key, F.lit(False)), at + step).otherwise(at),
    )


def with_next(documents: DataFrame) -> DataFrame:
    """Adds to each row, as next_<column>, the row with the next smaller doc_id; the last row's next is the first.

    Rows with a NULL doc_id come last; rows with equal ids follow each other
    in the order of the other columns. Windows run over ranges of doc_id, four
    for each shuffle partition. The first row of a range is also given to the
    range before it, so no range needs another.
    """
    columns = documents.columns
    key = F.coalesce(F.col("doc_id"), F.lit(-(2**63)))
    ranges = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges + 1)]
    found = documents.agg(F.percentile_approx(key, shares, RANGE_ACCURACY), F.max(key)).first()
    cuts = sorted({*(found[0] or [0]), found[1] or 0})
    place = F.col("_place")
    own = F.struct(place.alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(((place + 1) % len(cuts)).alias("range"), F.lit(True).alias("guest"))
    heads_range = F.get(F.lit(cuts).cast("array<long>"), place) == F.col("_key")
    order = Window.partitionBy("_at.range").orderBy("_at.guest", F.desc("_key"), *[c for c in columns if c != "doc_id"])
    return (
        documents.withColumn("_key", key)
        .withColumn("_place", _place(cuts, F.col("_key")))
        .withColumn("_at", F.explode(F.when(heads_range, F.array(own, guest)).otherwise(F.array(own))))
        .select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
        .where("NOT _at.guest")
        .drop("_key", "_place", "_at")
    )


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Anchors of all documents, and how they stand an edit of the last third and tell the next document apart.

    Takes doc_id and text; other columns are ignored and NULL text is empty.
    The edited text has its last floor(n_chars / 3) characters replaced by the
    first as many of the next document in descending doc_id order. A
    fingerprint holds all anchors with their positions; fingerprint_anchors
    reads it back, and likeness compares two. `digest` is a short key of the
    document's own.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    moved = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - moved), F.substring("next_text", F.lit(1), moved))

    def compared(own: Column, changed: Column, following: Column) -> Column:
        return F.struct(
            fingerprint(own).alias("fingerprint"),
            fingerprint(changed).alias("edited_fingerprint"),
            likeness(own, changed).alias("near_edited"),
            likeness(own, following).alias("near_next"),
            digest(own).alias("digest"),
        )

    found = F.array(anchors(F.col("text")), anchors(F.col("edited")), anchors(F.col("next_text")))
    return (
        with_next(texts)
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .withColumn("edited", edited)
        .withColumn("found", _let(found, lambda x: compared(*[F.get(x, F.lit(k)) for k in range(3)])))
        .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "found.*")
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints every document and its edited text."""
    return edited_fingerprints(read_source(spark, sf_dir, "documents"))
