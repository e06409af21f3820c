"""Token ids of whole texts, from public tokenizer files."""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex

from tillroll.llm.textbytes import slices

# Words and pieces of words kept in memory by one Python worker.
KNOWN_WORDS = 400_000
KNOWN_PIECES = 600_000
ROWS_AT_ONCE = 512

# How tokenizers that work on bytes divide a text unless they say otherwise.
BYTE_LEVEL_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Below this character, Latin, Greek and Cyrillic, all versions of Unicode agree on what is a letter.
SETTLED = "\u0530"


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_pattern(tokenizer: dict) -> str | None:
    """The pattern whose matches a byte-level tokenizer encodes one by one; None if it divides texts otherwise."""
    match tokenizer["pre_tokenizer"]:
        case {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}:
            return BYTE_LEVEL_PIECES
        case {
            "type": "Sequence",
            "pretokenizers": [
                {"type": "Split", "behavior": "Removed", "invert": True, "pattern": {"Regex": pattern}},
                {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
            ],
        }:
            return pattern
    return None


# Rules that Python's own functions follow too, as long as no sigma is lowered.
PLAIN_NORMALIZER = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def byte_characters() -> dict[int, int]:
    """The printable character that stands for each byte in byte-level vocabularies, by the byte's value."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return dict(zip(printable, printable, strict=True)) | {b: 256 + i for i, b in enumerate(others)}


def forget(known: dict[str, bytes], most: int) -> dict[str, bytes]:
    """When more than `most` are known, the half learned first, as common words are met early."""
    return known if len(known) <= most else dict(islice(known.items(), most // 2))


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit token ids as the tokenizers library does, without special tokens added.

    A tokenizer first divides a text into pieces, about words, and encodes each
    alone. Ids of known pieces come from memory, and so do those of whole words
    with the space before them. Texts that hold a token added to the
    vocabulary, such as an end mark, go through the library as they are.
    """

    MARK = "\x01"

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        pattern = piece_pattern(rules)
        # White space as Unicode defines it; \s differs between libraries.
        self.pattern = pattern and regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.added = {token["content"][:2] for token in rules["added_tokens"]}
        self.normalizer, self.model = self.tokenizer.normalizer, self.tokenizer.model
        self.is_plain = (rules["normalizer"] or {}).get("normalizers") == PLAIN_NORMALIZER
        self.characters = byte_characters()
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.mark = b"".join(self._pieces(f" {self.MARK}")) if self.pattern else b""

    def encode_whole(self, texts: Sequence[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _normalized(self, text: str) -> str:
        if self.normalizer is None:
            return text
        if self.is_plain and "\u03a3" not in text:
            # White space isn't replaced: it is in no piece.
            return unicodedata.normalize("NFC", text).lower()
        return self.normalizer.normalize_str(text)

    def _pieces(self, text: str) -> list[bytes]:
        """The ids of each piece of a text."""
        pieces = self.pattern.findall(self._normalized(text))
        found = list(map(self.pieces.get, pieces))
        if None in found:
            for i, piece in enumerate(pieces):
                if found[i] is None:
                    spelled = piece.encode().decode("latin-1").translate(self.characters)
                    found[i] = self.pieces[piece] = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        return found

    def _by_pieces(self, text: str) -> bytes:
        return b"".join(self._pieces(text)) if not text or max(text) < SETTLED else self.encode_whole([text])[0]

    def _learn(self, words: set[str]) -> None:
        """Adds words with the space before them to memory: all in one text, with a mark after each."""
        plain = [w for w in words if max(w) < SETTLED and self.MARK not in w]
        ids: list[bytes] = []
        known = iter(plain)
        for piece in self._pieces("".join(f" {w} {self.MARK}" for w in plain)):
            if piece == self.mark:
                self.words[next(known)] = b"".join(ids)
                ids = []
            else:
                ids.append(piece)
        for word in words.difference(plain):
            self.words[word] = self._by_pieces(" " + word)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        if self.pattern is None:
            return self.encode_whole(texts)
        self.words, self.pieces = forget(self.words, KNOWN_WORDS), forget(self.pieces, KNOWN_PIECES)
        divided, new = [], set()
        for text in texts:
            if any(mark in text for mark in self.added):
                divided.append(self.encode_whole([text])[0])
                continue
            first, *words = text.split(" ")
            unseen = set(words).difference(self.words)
            # White space next to a space belongs to one piece with it.
            if first[-1:].isspace() or any(not w or w[0].isspace() or w[-1].isspace() for w in unseen):
                divided.append(self._by_pieces(text))
            else:
                divided.append((first, words))
                new |= unseen
        self._learn(new)
        return [d if isinstance(d, bytes) else self._by_pieces(d[0]) + b"".join(map(self.words.__getitem__, d[1])) for d in divided]


@cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder per file and Python worker."""
    return TextEncoder(path)


def encode_column(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[pa.RecordBatch, int, list[bytes]]]:
    """Ids of the second column's texts in slices: the batch, the slice's first row, its ids. NULL is empty."""
    encoder = text_encoder(path)
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            texts = [t or "" for t in batch.column(1).slice(first, ROWS_AT_ONCE).to_pylist()]
            for lo, hi in slices(texts):
                yield batch, first + lo, encoder.encode(texts[lo:hi])
