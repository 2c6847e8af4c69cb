"""Shared helpers for the corpus operators' tests."""

from __future__ import annotations

import random

import pytest

WORDS = ["the", "of", "and", "Öl", "rot", "x1", "to", "été", "bar", "a"]


@pytest.fixture()
def rng():
    return random.Random(5)


@pytest.fixture()
def sentence(rng):
    """Makes sentences of made-up words."""
    return lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
