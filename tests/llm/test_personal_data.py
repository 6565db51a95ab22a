"""Personal data: the fixed patterns against their plain form, and very long texts."""

from __future__ import annotations

import random
import re
import time

import pytest

from keelson.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    def holds(kind: str, found: str) -> bool:
        digits = [int(c) for c in found if c in "0123456789"]
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "card":
            total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            return 12 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    found = [(m.start(), i, m.end()) for i, (kind, pattern) in enumerate(PLAIN.items()) for m in re.finditer(pattern, text) if holds(kind, m[0])]
    return [(a, b, list(PLAIN)[i]) for a, i, b in sorted(found)]


def test_base_spans_equal_those_of_the_plain_patterns():
    # Made-up texts from the characters that matter.
    rng = random.Random(3)
    parts = ["a", "b.c", "@", "x@y.zz", ".", "-", " ", "+", "1", "25", "300", "0.0.0.0", "10.0.0.7", "4111 1111 1111 1111", "+1 (017) 555-7713", "_", "%", "\n", "é", "("]
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
        assert personal_data.base_spans(text) == plain_spans(text), text


@pytest.fixture(scope="module")
def model():
    # Made-up numbers and addresses to learn from.
    return personal_data.train(["a.b@example.com", "10.0.0.7", "call +1 (017) 555-7713", "4111 1111 1111 1111", "5 and 17", "v2", "3.14"])


@pytest.mark.parametrize("text,spans", [
    ("1.2.3." + "0" * 5000, 1), ("7" * 1_000_000, 0), ("a" * 1_000_000 + "@", 0), ("a" * 500_000 + " 5 " + "b" * 500_000, 0),
    ("12345 " * 100_000, 0), ("a@b.cc " * 50_000, 50_000), ("@" * 300_000, 0), ("1." * 300_000, 75_000)],
    ids=["zeros", "digits", "letters", "long words", "numbers", "addresses", "at signs", "dotted"])
def test_very_long_texts_take_seconds(model, text, spans):
    began = time.monotonic()
    assert sum(kind in ("email", "ip") for _, _, kind in personal_data.base_spans(text)) == spans
    for _, region in personal_data.regions(text):
        model.best(region)
    assert time.monotonic() - began < 20
