"""Fixtures for the training-data operators."""

from __future__ import annotations

import random

import pytest

# Invented filler words for made-up test texts.
WORDS = ("amber basin cedar delta ember fjord grove haven inlet jetty knoll larch maple north ocean pearl quill "
         "river stone tulip umber vista wharf xenon yacht zebra").split()


def invented(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="session")
def prose():
    """A function that invents ``n`` words, the same ones for the same seed."""
    return invented
