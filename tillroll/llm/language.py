"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads windows of WINDOW bytes in both directions and gives every
position a chance for each language; a document's languages are the mean over
all its positions. Its gates use clipped straight lines, which numpy computes
several times faster than exponentials.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import textbytes
from tillroll.llm.quality import held_out, training_sample
from tillroll.sources.tables import read_source

WINDOW = 128
UNITS = 8
WINDOWS_AT_ONCE = 1024
TRAINING_DOCUMENTS = 12_000
UNKNOWN = "und"


class Direction:
    """Gated recurrent units that read windows from one end; arrays run over time, window, unit."""

    def __init__(self, rng: np.random.Generator):
        def start(*shape):
            return (rng.standard_normal(shape) * 0.3).astype(np.float32)

        self.weights = {
            "gates_in": start(256, 2 * UNITS) + np.float32(0.5),
            "gates_own": start(UNITS, 2 * UNITS),
            "state_in": start(256, UNITS),
            "state_own": start(UNITS, UNITS),
        }

    def read(self, data: np.ndarray, keep: bool = False):
        """States after each byte of data (time, window); with keep, also what learning needs."""
        gates_in, gates_own, state_in, state_own = self.weights.values()
        steps, count = data.shape
        states = np.zeros((steps + 1, count, UNITS), np.float32)
        kept = []
        for t in range(steps):
            before = states[t]
            gates = gates_in[data[t]]
            gates += before @ gates_own
            np.clip(gates, 0, 1, out=gates)
            reset, hold = gates[:, :UNITS], gates[:, UNITS:]
            new = (reset * before) @ state_own
            new += state_in[data[t]]
            np.clip(new, -1, 1, out=new)
            after = states[t + 1]
            np.subtract(before, new, out=after)
            after *= hold
            after += new
            if keep:
                kept.append((gates, new))
        return (states, kept) if keep else states[1:]

    def slopes(self, data: np.ndarray, states: np.ndarray, kept: list, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time: slopes of the weights, from those of the states."""
        _, gates_own, _, state_own = self.weights.values()
        out = {k: np.zeros_like(w) for k, w in self.weights.items()}
        flow = np.zeros_like(states[0])
        gate_slopes = np.empty((*data.shape, 2 * UNITS), np.float32)
        new_slopes = np.empty((*data.shape, UNITS), np.float32)
        for t in reversed(range(len(data))):
            before, (gates, new) = states[t], kept[t]
            reset, hold = gates[:, :UNITS], gates[:, UNITS:]
            flow = flow + wanted[t]
            to_new = flow * (1 - hold) * (np.abs(new) < 1)
            through = to_new @ state_own.T
            to_gates = np.concatenate([through * before, flow * (before - new)], axis=1)
            to_gates *= (gates > 0) & (gates < 1)
            out["state_own"] += (reset * before).T @ to_new
            out["gates_own"] += before.T @ to_gates
            gate_slopes[t], new_slopes[t] = to_gates, to_new
            flow = flow * hold + through * reset + to_gates @ gates_own.T
        for name, slopes in (("gates_in", gate_slopes), ("state_in", new_slopes)):
            flat = slopes.reshape(-1, slopes.shape[-1])
            for unit in range(flat.shape[1]):
                out[name][:, unit] = np.bincount(data.ravel(), flat[:, unit], 256)
        return out


def softmax(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max(axis=-1, keepdims=True))
    return values / values.sum(axis=-1, keepdims=True)


class LanguageNetwork:
    def __init__(self, languages: Sequence[str]):
        rng = np.random.default_rng(3)
        self.languages = list(languages)
        self.directions = [Direction(rng), Direction(rng)]
        self.output = {"output": (rng.standard_normal((2 * UNITS + 1, len(self.languages))) * 0.1).astype(np.float32)}

    def position_chances(self, data: np.ndarray) -> np.ndarray:
        """Chance of each language at every position of windows (time, window)."""
        forward, backward = self.directions[0].read(data), self.directions[1].read(data[::-1])[::-1]
        output = self.output["output"]
        values = forward @ output[:UNITS]
        values += backward @ output[UNITS:-1]
        values += output[-1]
        np.exp(values, out=values)
        values /= values.sum(axis=-1, keepdims=True)
        return values

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 600, batch: int = 128, rate: float = 0.01) -> None:
        """Learns labels (index of the language) of windows (window, time) with Adam; byte 0 is padding."""
        rng = np.random.default_rng(4)
        groups = [self.directions[0].weights, self.directions[1].weights, self.output]
        moments = [{k: (np.zeros_like(w), np.zeros_like(w)) for k, w in g.items()} for g in groups]
        step = 0
        while step < steps:
            order = rng.permutation(len(windows))
            for lo in range(0, min(len(order), batch * (steps - step)), batch):
                chosen = order[lo : lo + batch]
                data = np.ascontiguousarray(windows[chosen].T)
                forward, kept_forward = self.directions[0].read(data, keep=True)
                backward, kept_backward = self.directions[1].read(data[::-1], keep=True)
                both = np.concatenate([forward[1:], backward[1:][::-1], np.ones((*data.shape, 1), np.float32)], axis=2)
                errors = softmax(both @ self.output["output"])
                errors[:, np.arange(len(chosen)), labels[chosen]] -= 1
                errors *= (data > 0)[:, :, None] / np.float32(max(1, np.count_nonzero(data)))
                back = errors @ self.output["output"].T
                slopes = [
                    self.directions[0].slopes(data, forward, kept_forward, back[:, :, :UNITS]),
                    self.directions[1].slopes(data[::-1], backward, kept_backward, back[::-1, :, UNITS:-1]),
                    {"output": both.reshape(-1, both.shape[2]).T @ errors.reshape(-1, errors.shape[2])},
                ]
                step += 1
                size = np.sqrt(sum(float((s**2).sum()) for g in slopes for s in g.values()))
                pace = rate * (1 - step / (steps + 1))
                for group, own, found in zip(groups, moments, slopes, strict=True):
                    for name, slope in found.items():
                        slope *= min(1.0, 1.0 / (size + 1e-9))
                        mean, spread = own[name]
                        mean += 0.1 * (slope - mean)
                        spread += 0.01 * (slope**2 - spread)
                        group[name] -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)

    def chances(self, texts: Sequence[str]) -> np.ndarray:
        """Chance of each language for every whole text, the mean over its positions."""
        out = np.zeros((len(texts), len(self.languages)))
        for lo, hi in textbytes.slices(texts):
            data, starts = textbytes.joined_bytes(texts[lo:hi])
            counts = -(-np.diff(starts) // WINDOW)
            owner = np.repeat(np.arange(hi - lo), counts)
            firsts = np.repeat(starts[:-1], counts) + WINDOW * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
            sizes = np.minimum(WINDOW, starts[1:][owner] - firsts)
            padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
            for k in range(0, len(owner), WINDOWS_AT_ONCE):
                first, size = firsts[k : k + WINDOWS_AT_ONCE], sizes[k : k + WINDOWS_AT_ONCE]
                inside = np.arange(WINDOW)[:, None] < size
                windows = padded[first + np.arange(WINDOW)[:, None]] * inside
                found = self.position_chances(windows)
                found *= inside[:, :, None]
                np.add.at(out, lo + owner[k : k + WINDOWS_AT_ONCE], found.sum(axis=0))
        return out / out.sum(axis=1, keepdims=True)


def fit_languages(documents: DataFrame, rows: int = TRAINING_DOCUMENTS) -> LanguageNetwork | None:
    """Learns documents.lang from one window each of at most `rows` documents outside the held-out fifth.

    The documents are those with the smallest hash of doc_id; a window starts
    anywhere in its text. Without a labelled document there is no network.
    """
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.lit(1), F.char_length("text") - WINDOW)) + 1
    known = documents.where("lang IS NOT NULL").where(~held_out(F.col("doc_id")))
    sample = (
        training_sample(known, known.count(), rows)
        .where("text IS NOT NULL")
        .select("lang", F.substring("text", place.cast("int"), F.lit(WINDOW)).alias("part"), "place")
        .orderBy("place", "lang", "part")
        .limit(rows)
        .toPandas()
    )
    if sample.empty:
        return None
    network = LanguageNetwork(sorted(set(sample["lang"])))
    parts = [p.encode("utf-8", "replace")[:WINDOW] for p in sample["part"]]
    windows = np.frombuffer(b"".join(p.ljust(WINDOW, b"\0") for p in parts), np.uint8).reshape(-1, WINDOW)
    if len(network.languages) > 1:
        network.fit(windows, np.searchsorted(network.languages, sample["lang"].to_numpy(str)))
    return network


def language_of(text: Column, network: LanguageNetwork | None) -> Column:
    """Struct of lang_pred and score for a text; `und` with score 0 for one that is NULL or has no letter."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = [i for i, t in enumerate(texts) if network is not None and t and any(map(str.isalpha, t))]
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if known:
            chances = network.chances([texts.iloc[i] for i in known])
            for i, row in zip(known, chances, strict=True):
                names[i], scores[i] = network.languages[int(row.argmax())], min(1.0, row.max())
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return predict(text)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document."""
    documents = read_source(spark, sf_dir, "documents")
    found = language_of(F.col("text"), fit_languages(documents)).alias("found")
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found).select("doc_id", "held_out", "found.*")
