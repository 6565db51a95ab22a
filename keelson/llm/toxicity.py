"""Toxic passages in texts, by a linear-chain conditional random field over words.

Labels say only which documents are toxic. Words, or beginnings of words, that
occur in many toxic passages and hardly in clean ones mark the tokens to learn
from; the field then weighs all beginnings of a word together with the state
of its neighbours. Forward and backward messages give each word's probability
of being toxic. Their sum, small ones left out, and the text's length decide the document's score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from keelson.llm.batches import map_text_lists
from keelson.sources.tables import load_table

WORDS = re.compile(r"[^\W\d_]+")
STEMS = range(3, 9)   # lengths of the beginnings that count as features
LONGEST = 64          # words in a passage to learn from
DOCUMENTS = 4000      # labelled documents of each class to learn from
PASSAGES = 15000      # their passages of each class
FITTED = 4000         # passages of each class that the field's weights are fitted on
BACKGROUND = 0.02     # probability that unknown words may have without being evidence
SHORT = 50            # words below which a text's length hardly matters
HELD = 500_000        # words scored at a time, and words whose weights a task remembers


class Field(NamedTuple):
    weights: dict[str, float]
    bias: float
    step: np.ndarray                     # weight of each state after each other one
    document: tuple[float, float, float]  # weights of the evidence and the length, and intercept


def features(word: str) -> list[str]:
    return [word[:k] for k in STEMS if len(word) >= k] + [word + "$"]


def chain(odds: np.ndarray, starts: np.ndarray, step: np.ndarray) -> np.ndarray:
    """The toxic state's share of all weight after each word, given the words up to it.

    odds weigh the toxic state of each word against the clean one, and `starts`
    marks the words before which nothing counts. Equal blocks of words advance
    side by side: first to find what each makes of either state, then from the
    state that the blocks before it lead to.
    """
    n = len(odds)
    size = max(1, math.isqrt(n))
    width = -(-n // size)

    def columns(values: np.ndarray, fill: float) -> np.ndarray:
        return np.ascontiguousarray(np.append(values, np.full(size * width - n, fill)).reshape(width, size).T)

    a, b = (columns(np.where(starts, 0.5, step[i, 0]), 1.0 - i) for i in (0, 1))
    c, d = (columns(np.where(starts, 0.5, step[i, 1]) * odds, float(i)) for i in (0, 1))
    clean, toxic = (np.array([[1.0 - i], [float(i)]]).repeat(width, 1) for i in (0, 1))
    for i in range(size):
        clean, toxic = a[i] * clean + b[i] * toxic, c[i] * clean + d[i] * toxic
        total = (clean + toxic).sum(0)
        clean, toxic = clean / total, toxic / total
    state, enter = np.array([1.0, 0.0]), np.empty((2, width))
    for i in range(width):
        enter[:, i] = state
        state = np.array([clean[:, i] @ state, toxic[:, i] @ state])
        state /= state.sum()
    clean, toxic = enter
    share = np.empty((size, width))
    for i in range(size):
        clean, toxic = a[i] * clean + b[i] * toxic, c[i] * clean + d[i] * toxic
        total = clean + toxic
        clean, toxic = clean / total, toxic / total
        share[i] = toxic
    return share.T.reshape(-1)[:n]


def marginals(odds: np.ndarray, starts: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's probability of being toxic, and the messages from the left and from the right."""
    ahead = chain(odds, starts, step)
    back = chain(odds[::-1], np.append(starts[1:], True)[::-1], step.T)[::-1]
    toxic = ahead * back / odds
    return toxic / (toxic + (1 - ahead) * (1 - back)), ahead, back


def passages(text: str) -> list[str]:
    """A text cut after words picked by their hash, so that near copies share most passages."""
    found, part = [], []
    for word in WORDS.findall(text.lower()):
        part.append(word[:24])
        if len(part) == LONGEST or xxhash.xxh32_intdigest(word) % 32 == 0:
            found.append(" ".join(part))
            part = []
    return found + [" ".join(part)] if part else found


def marked_beginnings(toxic: list[list[str]], clean: list[list[str]]) -> set[str]:
    """Features of toxic passages beyond chance: at least eight times as common as in clean ones."""
    a, b = (Counter(f for p in side for f in {f for w in p for f in features(w)}) for side in (toxic, clean))
    share = len(toxic) / (len(toxic) + len(clean))
    found = set()
    for f, n in a.items():
        m = b[f]
        surprise = n * math.log(n / (n + m) / share) + (m * math.log(m / (n + m) / (1 - share)) if m else 0)
        if (n + 0.5) * (len(clean) + 1) >= 8 * (m + 0.5) * (len(toxic) + 1) and surprise >= 12:
            found.add(f)
    return found


def fit(toxic: list[str], clean: list[str], fitted: int = FITTED, rounds: int = 60) -> tuple[dict[str, float], float, np.ndarray]:
    """Weights of features, bias and steps between states that make the marked words likeliest.

    All passages decide which words are marked; the first `fitted` of each class decide the weights.
    """
    sides = [[p.split() for p in side] for side in (toxic, clean)]
    marked = marked_beginnings(*sides)
    sides = [side[:fitted] for side in sides]
    words = {}
    order = np.array([words.setdefault(w, len(words)) for side in sides for p in side for w in p])
    starts = np.zeros(len(order), bool)
    starts[np.cumsum([0] + [len(p) for side in sides for p in side])[:-1]] = True
    names, pairs = {}, []
    for w, i in words.items():
        pairs += [(i, names.setdefault(f, len(names))) for f in features(w)]
    word, feature = np.array(pairs).T
    hit = np.array([not marked.isdisjoint(features(w)) for w in words])
    truth = hit[order] & (np.arange(len(order)) < sum(map(len, sides[0])))
    values = np.zeros(len(names) + 5)  # features, bias, steps
    values[-5:] = -4, 0, -1, -1, 0
    mean, square = np.zeros_like(values), np.zeros_like(values)
    inner = np.flatnonzero(~starts)
    seen = np.bincount(truth[inner - 1] * 2 + truth[inner], minlength=4)
    for i in range(1, rounds + 1):
        step = np.exp(values[-4:]).reshape(2, 2)
        odds = np.exp(np.clip(values[-5] + np.bincount(word, values[feature], len(words)), -15, 15))[order]
        p, ahead, back = marginals(odds, starts, step)
        joint = np.stack([(1 - ahead[inner - 1]) * (1 - back[inner]), (1 - ahead[inner - 1]) * back[inner],
                          ahead[inner - 1] * (1 - back[inner]), ahead[inner - 1] * back[inner]]) * step.reshape(4, 1)
        off = truth - p
        slope = np.concatenate([np.bincount(feature, np.bincount(order, off, len(words))[word], len(names)),
                                [off.sum()], seen - (joint / joint.sum(0)).sum(1)]) - 0.1 * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        values += 0.2 * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-3)
    return ({f: float(values[i]) for f, i in names.items() if abs(values[i]) > 0.01}, float(values[-5]), np.exp(values[-4:]).reshape(2, 2))


def fit_document(evidence: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic weights of the logarithms of evidence and length, and the intercept."""
    x = np.stack([np.log(evidence + 0.02), np.log(words + SHORT), np.ones(len(words))], 1)
    w = np.array([1.0, 0.0, 0.0])
    for _ in range(30):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (toxic - p) - 0.1 * w)
    return tuple(map(float, w))


class Odds(dict):
    """Odds of words by their spelling, worked out when first asked for."""

    def __init__(self, field: Field):
        super().__init__()
        self.field = field

    def __missing__(self, word: str) -> float:
        if len(self) >= HELD:
            self.clear()
        total = self.field.bias + sum(self.field.weights.get(f, 0.0) for f in features(word.lower()[:24]))
        self[word] = found = math.exp(min(15.0, max(-15.0, total)))
        return found


def tag(texts: list[bytes], odds: Odds) -> list[tuple[float, int, list[dict]]]:
    """Per text: the probability of toxic words beyond the background, added up, all words, and the stretches likelier toxic than not."""
    found, held, size = [], [], 0

    def flush() -> None:
        lengths = np.array([len(words) for _, words in held])
        values = np.fromiter((odds[w] for _, words in held for w in words), float, lengths.sum())
        begin = np.cumsum(lengths) - lengths
        starts = np.zeros(len(values) + 1, bool)
        starts[begin] = True
        p = marginals(values, starts[:-1], odds.field.step)[0] if len(values) else values
        total = np.append(0, np.maximum(0, p - BACKGROUND).cumsum())
        for (text, words), a, n in zip(held, begin.tolist(), lengths.tolist()):
            hits, spans = np.flatnonzero(p[a:a + n] > 0.5).tolist(), []
            if hits:
                places, last = [m.span() for m in WORDS.finditer(text)], -2
                for i in hits:
                    if i == last + 1:
                        spans[-1]["end"] = places[i][1]
                    else:
                        spans.append({"start": places[i][0], "end": places[i][1]})
                    last = i
            found.append((float(total[a + n] - total[a]), n, spans))
        held.clear()

    for text in texts:
        text = text.decode(errors="replace")
        held.append((text, WORDS.findall(text)))
        size += len(held[-1][1])
        if size > HELD:
            flush()
            size = 0
    if held:
        flush()
    return found


def learn_field(docs: DataFrame, labels: DataFrame, learn: Column | None = None, documents: int = DOCUMENTS,
                most: int = PASSAGES) -> Field | None:
    """A field learnt from at most `documents` documents and `most` passages of each class; None without both classes."""
    known = (labels.where(F.col("toxic").isin(0, 1) & (F.lit(True) if learn is None else learn))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    picked = known.where("toxic = 1").orderBy(*order).limit(documents).unionAll(known.where("toxic = 0").orderBy(*order).limit(documents))
    chosen = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def cut(batches):
        for batch in batches:
            for toxic, text in zip(*(batch.column(c).to_pylist() for c in ("toxic", "text"))):
                parts = passages(text or "")
                yield pa.RecordBatch.from_arrays([pa.array([toxic] * len(parts), pa.int32()), pa.array(parts, pa.string())], names=["toxic", "passage"])

    parts = chosen.select(F.col("toxic").cast("int"), "text").mapInArrow(cut, "toxic int, passage string").distinct()
    place = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("passage"), "passage"))
    rows = parts.withColumn("place", place).where(F.col("place") <= most).orderBy("place").collect()
    sides = [[r.passage for r in rows if r.toxic == v] for v in (1, 0)]
    if not all(sides):
        return None
    field = Field(*fit(*sides), (1.0, 0.0, 0.0))
    rows = map_text_lists(chosen, tagger(docs.sparkSession, field), TAGS, keep=("doc_id", "toxic")).drop("spans").toPandas()
    rows = rows.drop_duplicates(["evidence", "n_words"])  # copies of a document count once
    return field._replace(document=fit_document(*(rows[c].to_numpy(float) for c in ("evidence", "n_words", "toxic"))))


TAGS = "evidence double, n_words long, spans array<struct<start: bigint, end: bigint>>"


def tagger(spark: SparkSession, field: Field):
    """A function for map_text_lists; each task keeps its own memory of words."""
    shared, own = spark.sparkContext.broadcast(field), []

    def run(texts: list[bytes]) -> list[tuple]:
        if not own:
            own.append(Odds(shared.value))
        return tag(texts, own[0])
    return run


def toxic_spans(docs: DataFrame, labels: DataFrame, learn: Column | None = None, documents: int = DOCUMENTS, most: int = PASSAGES) -> DataFrame:
    """doc_id, score (0 to 1), evidence, n_words and spans per row.

    Spans are the start and end, in code points, of stretches of toxic words;
    evidence adds up the words' probabilities beyond BACKGROUND. `learn` picks the labels to
    learn from. Null and empty texts have no spans and the score of a text
    without evidence. Repeated rows each give a row; a document labelled twice
    counts as toxic if either label says so. Where the labels lack one of the two classes,
    every score is 0.5.
    """
    field = learn_field(docs, labels, learn, documents, most)
    if field is None:
        return docs.select("doc_id", F.lit(0.5).alias("score"), F.lit(0.0).alias("evidence"), F.lit(0).cast("long").alias("n_words"),
                           F.lit(None).cast("array<struct<start: bigint, end: bigint>>").alias("spans"))
    evidence, length, intercept = field.document
    margin = evidence * F.log(F.col("evidence") + 0.02) + length * F.log(F.col("n_words") + float(SHORT)) + intercept
    return map_text_lists(docs, tagger(docs.sparkSession, field), TAGS).withColumn("score", 1 / (1 + F.exp(-margin)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores learned from four fifths of the documents; the rest is marked held_out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = toxic_spans(load_table(spark, folder, "documents"), load_table(spark, folder, "labels"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
