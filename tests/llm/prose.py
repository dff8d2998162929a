"""Seeded random text generators for tests."""

import random
import string


def random_words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(n)
    ]


def random_text(n_words: int, seed: int) -> str:
    return " ".join(random_words(n_words, seed))
