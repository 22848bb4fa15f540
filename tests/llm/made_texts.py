"""Made-up prose for the tests of corpus operators."""

from __future__ import annotations

import random


def prose(seed: int, n: int) -> str:
    """``n`` made-up words; equal seeds give equal text."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(n))
