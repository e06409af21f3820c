import random

import pytest

# Made-up words for the tests' texts.
WORDS = "anot belu cari dost emin folu gera hisk ilom jund kelp lura mobi nesk olid purt quen rask silo tref".split()


@pytest.fixture()
def prose():
    """A function giving n made-up words, the same for the same seed."""

    def text(n: int, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))

    return text
