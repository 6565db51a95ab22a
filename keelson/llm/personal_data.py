"""Finding e-mail addresses, IP addresses, card and phone numbers in texts.

Patterns with fixed rules give the base spans. A semi-Markov conditional
random field, trained on them, adds what it finds between them.
"""

from __future__ import annotations

import hashlib
import math
import re
import string
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, functions as F

from keelson.llm.batches import map_texts
from keelson.sources.tables import load_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}"),  # a match starts where its digits start
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# Runs of white-space separated words that hold a digit or an at sign.
REGION = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*[0-9@][^\x20\x09-\x0D]*(?:\x20[^\x20\x09-\x0D0-9@]*[0-9@][^\x20\x09-\x0D]*)*")
TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|[\W_]")
LONGEST = 16
KNOWN = 100_000  # looks of spans that a task remembers
SAMPLE = 3000
REGIONS = 400
REGION_LENGTH = 79


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def holds(kind: str, text: str) -> bool:
    """Whether a match of the kind's pattern passes its rule."""
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        parts = [p.lstrip("0") for p in text.split(".")]
        return all(len(p) < 4 and int(p or 0) < 256 for p in parts)
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right, found from their at signs, in time that grows with the text's length only."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = last + len(text[last:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            found.append((start, last))
        at = text.find("@", last)
    return found


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the matches that pass, by start and then kind."""
    found = [(a, 0, b) for a, b in emails(text)]
    for order, kind in enumerate(KINDS[1:], 1):
        if kind == "phone" and "+" not in text:
            continue
        found += [(m.start(), order, m.end()) for m in PATTERNS[kind].finditer(text) if holds(kind, m[0])]
    return [(a, b, KINDS[o]) for a, o, b in sorted(found)]


def features(shape: str, digits: int, valid: bool | None) -> list[str]:
    """What describes a whole span: its shape, its digits (up to 20), their checksum and the marks in it."""
    out = ["shape " + shape, f"digits {digits}", "any"] + ([] if valid is None else [f"luhn {valid}"])
    return out + ["has " + c for c in "@+." if c in shape]


class SpanField:
    """Weights of (kind, feature); a kind of None is a single token outside every entity."""

    def __init__(self):
        self.weights: dict[tuple[str | None, str], float] = defaultdict(float)
        self.known: dict[tuple, tuple[float, str]] = {}  # the best kind of spans that look alike

    def spans(self, text: str, edges: list[int]) -> Iterator[tuple[int, int, tuple]]:
        """Every span of up to LONGEST tokens as (first token, token after, look), by its end."""
        tokens = [text[a:b] for a, b in zip(edges, edges[1:])]
        shapes = ["9" if "0" <= t[0] <= "9" else "a" if t[0].isalpha() else t for t in tokens]
        numbers = [t[:20] if s == "9" else "" for t, s in zip(tokens, shapes)]  # more digits make no difference
        for j in range(1, len(edges)):
            shape, digits = "", ""
            for i in range(j - 1, max(-1, j - 1 - LONGEST), -1):
                shape = shapes[i] + shape
                if numbers[i]:
                    digits = (numbers[i] + digits)[:20]
                yield i, j, (shape, len(digits), luhn(digits) if 12 <= len(digits) <= 19 else None)

    def segments(self, text: str) -> tuple[list[int], list[tuple[int, int, str | None, list[str]]]]:
        """Token edges, and every candidate segment in the order of its end."""
        edges = [0, *(m.end() for m in TOKEN.finditer(text))]
        found = []
        for i, j, look in self.spans(text, edges):
            if i == j - 1:
                found.append((i, j, None, ["outside"]))
            found += [(i, j, kind, features(*look)) for kind in KINDS]
        return edges, found

    def score(self, kind: str | None, about: list[str]) -> float:
        return sum(self.weights.get((kind, f), 0.0) for f in about)

    def learn(self, text: str, truth: set[tuple[int, int, str]], step: float) -> None:
        """One gradient step on the log-likelihood of the true segmentation."""
        edges, found = self.segments(text)
        n, low = len(edges), -math.inf
        join = lambda a, b: b if a == low else a if b == low else max(a, b) + math.log1p(math.exp(-abs(a - b)))
        scores = [self.score(kind, about) for _, _, kind, about in found]
        ahead, behind = [0.0] + [low] * (n - 1), [low] * (n - 1) + [0.0]
        for (i, j, _, _), s in zip(found, scores):
            ahead[j] = join(ahead[j], ahead[i] + s)
        for (i, j, _, _), s in zip(reversed(found), reversed(scores)):
            behind[i] = join(behind[i], behind[j] + s)
        inside = [any(a <= edges[i] < b for a, b, _ in truth) for i in range(n)]
        for (i, j, kind, about), s in zip(found, scores):
            right = not inside[i] if kind is None else (edges[i], edges[j], kind) in truth
            off = right - math.exp(min(0.0, ahead[i] + s + behind[j] - ahead[-1]))
            if abs(off) > 1e-4:
                for f in about:
                    self.weights[kind, f] += step * off

    def best(self, text: str) -> list[tuple[int, int, str]]:
        """The entities of the best segmentation; segments are at most LONGEST tokens."""
        edges = [0, *(m.end() for m in TOKEN.finditer(text))]
        outside, known = self.score(None, ["outside"]), self.known
        top: list[tuple[float, int, str | None]] = [(0.0, 0, None)] + [(-math.inf, 0, None)] * (len(edges) - 1)
        for i, j, look in self.spans(text, edges):
            if i == j - 1 and (s := top[i][0] + outside) > top[j][0]:
                top[j] = (s, i, None)
            best = known.get(look)
            if best is None:
                if len(known) >= KNOWN:
                    known.clear()
                about = features(*look)
                best = known[look] = max(((self.score(k, about), k) for k in KINDS), key=lambda b: b[0])
            if (s := top[i][0] + best[0]) > top[j][0]:
                top[j] = (s, i, best[1])
        out, j = [], len(edges) - 1
        while j > 0:
            _, i, kind = top[j]
            if kind:
                out.append((edges[i], edges[j], kind))
            j = i
        return out[::-1]


def regions(text: str) -> list[tuple[int, str]]:
    return [(m.start(), m[0]) for m in REGION.finditer(text)] if re.search("[0-9@]", text) else []


def sample_regions(docs: DataFrame, sample: int, most: int, longest: int) -> list[str]:
    """At most `most` different regions of up to `longest` characters from `sample` documents, both picked by hash."""
    docs = docs.select("doc_id", "text")
    ids = (docs.where(F.col("text").rlike("[0-9@]")).select(F.col("doc_id").alias("picked"))
           .orderBy(F.xxhash64("picked"), "picked").limit(sample))
    picked = docs.join(F.broadcast(ids), docs["doc_id"].eqNullSafe(F.col("picked")), "left_semi")
    short = lambda data: (list({r for _, r in regions(data.decode()) if len(r) <= longest}),)
    found = map_texts(picked, short, "regions array<string>").select(F.explode("regions").alias("region")).distinct()
    return [r.region for r in found.orderBy(F.xxhash64("region"), "region").limit(most).collect()]


def train(found: list[str]) -> SpanField:
    field = SpanField()
    for turn in range(4):
        for region in found:
            spans = [s for s in base_spans(region)]
            if all(a[1] <= b[0] for a, b in zip(spans, spans[1:])):
                field.learn(region, set(spans), 0.5 / (1 + turn))
    return field


def written(spans) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def find_personal_data(docs: DataFrame, sample: int = SAMPLE, most: int = REGIONS, longest: int = REGION_LENGTH) -> DataFrame:
    """doc_id, base spans per kind, their digest, and all spans as kind:start:end in code points.

    The field learns from at most `most` different regions (runs of words with
    a digit or an at sign) of up to `longest` characters, out of `sample`
    documents; it reads every document. More regions take longer to learn from.
    Null text counts as empty and gives no spans.
    """
    field = docs.sparkSession.sparkContext.broadcast(dict(train(sample_regions(docs, sample, most, longest)).weights))

    own_model = []

    def find(data: bytes):
        text = data.decode()
        base = base_spans(text) if re.search("[0-9@]", text) else []
        if not own_model:  # one per task
            own_model.append(SpanField())
            own_model[0].weights = field.value
        starts, reach = [a for a, _, _ in base], list(accumulate((b for _, b, _ in base), max))
        more = []
        for at, region in regions(text) if field.value else []:
            for a, b, kind in own_model[0].best(region):
                before = bisect_left(starts, b + at)  # base spans that start before this one ends
                if not before or reach[before - 1] <= a + at:
                    more.append((a + at, b + at, kind))
        every = sorted([*base, *more], key=lambda s: (s[0], KINDS.index(s[2])))
        counts = [sum(kind == k for _, _, kind in base) for k in KINDS]
        return *counts, hashlib.sha256(written(base).encode()).hexdigest(), written(every)

    return map_texts(docs, find, "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    return find_personal_data(load_table(spark, folder, "documents"))
