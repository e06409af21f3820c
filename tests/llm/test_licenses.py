"""License matches in long texts, and which of overlapping ones are kept."""

import random
import time

from tillroll.llm.licenses import Detection, detect, rules

PHRASES = [
    "copyright 2020", "licensed under the apache license, version 2.0", "mit license", "gnu general public license v3",
    "spdx-license-identifier: mit", "all rights reserved", "version 2", "gpl", "the", "\n",
]


def keywords(text: str) -> set[str]:
    return {keyword for _, keyword in rules()[1].iter(text)}


def test_matches_inside_stronger_ones_are_left_out():
    """Against a comparison of every match with all kept before it."""
    rng = random.Random(3)
    for _ in range(50):
        text = " ".join(rng.choices(PHRASES, k=40))
        found, kept = keywords(text), []
        for rule in rules()[0]:
            for match in rule.pattern.finditer(text) if rule.keyword in found else ():
                if not any(k.start <= match.start() and match.end() <= k.end for k in kept):
                    kept.append(Detection(match.start(), match.end(), rule.label, rule.priority))
        assert kept and detect(text, found) == sorted(kept)


def test_long_texts_take_little_time():
    text = "copyright 2020\n" * 70_000
    start = time.process_time()
    assert len(detect(text, keywords(text))) == 70_000
    assert time.process_time() - start < 10
