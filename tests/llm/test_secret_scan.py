"""Random strings are told from ordinary names, however many names there are."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from linkcorpus.llm import secret_scan

WORDS = "get set user account name value index list table page count order item service manager factory handler request response".split()


def reported(strings: set[str]) -> set[str]:
    scored = {s: (secret_scan._band(len(s)), int(secret_scan.randomness(s) * secret_scan.STEPS)) for s in strings}
    cuts = secret_scan.least_steps(Counter(scored.values()), 0.1)
    return {s for s, (band, step) in scored.items() if step >= cuts[band]}


@pytest.mark.parametrize("planted", [0, 30, 500])
def test_secrets_among_many_names(planted):
    # Names as programs have them, and made-up secrets.
    rng = random.Random(3)
    names = {"".join(w.capitalize() for w in rng.choices(WORDS, k=rng.randint(4, 6))) + str(rng.randint(1, 99)) for _ in range(10_000)}
    names = {n for n in names if len(n) >= 20}
    secrets = {"".join(rng.choices(secret_scan.ENCODINGS[5], k=rng.choice([24, 32, 40]))) for _ in range(planted)}
    found = reported(names | secrets)
    assert len(found & names) <= 0.001 * len(names)
    assert len(found & secrets) >= 0.8 * planted
