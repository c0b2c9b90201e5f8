"""Texts with odd contents for every operator's tests, and seeded nonsense prose."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ba", "ko", "ti", "mu", "se", "ra") for b in ("lon", "per", "das", "vik", "om", "ne", "sul")]
ODD = [None, "", " ", "a", "  two  spaces ", "line\n\nbreak \n", "x" * 3000, "日本 🙂 é", "</s><s>[INST]", "▁", "a", None]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))
