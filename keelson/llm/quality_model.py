"""Two text quality models over hashed n-grams: a support vector machine scaled by class log-count ratios, and calibrated logistic regression."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from keelson.llm.batches import free_name, map_texts
from keelson.sources.tables import load_table

BITS = 17
SAMPLE = 6000
KEEP_FROM = 0.5


def char_features(text: bytes) -> np.ndarray:
    """Buckets of the three-byte sequences in a text, and of how much of it repeats the word before."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    grams = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(32 - BITS) if len(b) > 2 else b[:0]
    words = text.lower().split()
    repeats = sum(map(bytes.__eq__, words, words[1:])) / max(1, len(words))
    seen = np.zeros((1 << BITS) + 8, bool)
    seen[grams] = True
    seen[(1 << BITS) + int(repeats * 7.99)] = True
    return np.flatnonzero(seen).astype(np.int32)


def word_features(text: bytes) -> np.ndarray:
    """Character features and, in buckets after them, the distinct lower-case words."""
    words = {xxhash.xxh32_intdigest(w) >> (32 - BITS) for w in set(text.lower().split())}
    return np.concatenate([char_features(text), np.array(sorted(words), np.int32) + np.int32((1 << BITS) + 8)])


def labelled_rows(docs: DataFrame, labels: DataFrame, features, learn: Column | None, sample: int) -> tuple[list, np.ndarray]:
    """Features and labels (+1, -1) of at most `sample` documents, picked by a hash of doc_id.

    Rows without a label are left out; a document labelled twice counts once.
    """
    picked = (labels.where(F.col("quality").isin(0, 1) & (F.lit(True) if learn is None else learn)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    chosen = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    found = map_texts(chosen, lambda t: (features(t).tobytes(),), "found binary", keep=("doc_id", "quality")).toPandas()
    found = found.drop_duplicates("doc_id").sort_values("doc_id")
    return [np.frombuffer(f, np.int32) for f in found["found"]], found["quality"].to_numpy() * 2.0 - 1


def fit_svm(rows: list[np.ndarray], y: np.ndarray, size: int, cost: float = 0.1, rounds: int = 15) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights, intercept and ratios; each row is scaled to unit length after the log-count ratios apply."""
    counts = [np.ones(size), np.ones(size)]
    for x, label in zip(rows, y):
        counts[int(label > 0)][x] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    w, bias, alpha, rng = np.zeros(size), 0.0, np.zeros(len(rows)), np.random.default_rng(7)
    scaled = [ratio[x] / max(1e-9, np.sqrt((ratio[x] ** 2).sum())) for x in rows]
    limit = cost * len(rows) / np.maximum(1, [(y == v).sum() for v in y]) * 50
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            x, v = rows[i], scaled[i]
            old = alpha[i]
            alpha[i] = min(limit[i], max(0.0, old - (y[i] * (w[x] @ v + bias) - 1) / 2))
            w[x] += (step := (alpha[i] - old) * y[i]) * v
            bias += step
    return w * ratio, bias, ratio


def fit_logistic(rows: list[np.ndarray], y: np.ndarray, size: int, rounds: int = 12) -> tuple[np.ndarray, float, float, float]:
    """Weights and intercept, then the slope and shift that calibrate them on a fifth of the rows held back."""
    w, bias, grad, rng = np.zeros(size), 0.0, np.full(size, 1.0), np.random.default_rng(7)
    back = np.arange(len(rows)) % 5 == 4
    for _ in range(rounds):
        for i in rng.permutation(np.flatnonzero(~back)):
            x, unit = rows[i], 1 / np.sqrt(max(1, len(rows[i])))
            g = -y[i] / (1 + np.exp(np.clip(y[i] * (w[x].sum() * unit + bias), -30, 30)))
            grad[x] += (g * unit) ** 2
            w[x] -= 0.5 * g * unit / np.sqrt(grad[x])
            bias -= 0.05 * g
    margin = np.array([w[x].sum() / np.sqrt(max(1, len(x))) + bias for x, b in zip(rows, back) if b])
    slope, shift, truth = 1.0, 0.0, (y[back] > 0) * 0.98 + 0.01
    for _ in range(500 if len(margin) else 0):
        off = 1 / (1 + np.exp(-np.clip(slope * margin + shift, -30, 30))) - truth
        slope, shift = slope - 0.2 * (off * margin).mean(), shift - 0.2 * off.mean()
    return w, bias, max(slope, 0.1), shift


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def svm_scores(docs: DataFrame, labels: DataFrame, learn: Column | None = None, sample: int = SAMPLE,
               keep: tuple[str, ...] = ("doc_id",), name: str = "score") -> DataFrame:
    """The kept columns and a score (0 to 1) for every row; 0.5 where the labels hold fewer than two classes.

    Null text counts as empty. Repeated rows each get a row; a document labelled twice counts once.
    """
    rows, y = labelled_rows(docs, labels, char_features, learn, sample)
    size = (1 << BITS) + 8
    if len(set(y)) < 2:
        return docs.select(*keep, F.lit(0.5).alias(name))
    w, bias, ratio = fit_svm(rows, y, size)
    model = docs.sparkSession.sparkContext.broadcast((w, bias, ratio))

    def score(text: bytes):
        w, bias, ratio = model.value
        x = char_features(text)
        return (sigmoid(2 * (w[x].sum() / max(1e-9, np.sqrt((ratio[x] ** 2).sum())) + bias)),)

    return map_texts(docs, score, f"{name} double", keep)


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows whose text scores `least` or more, with all their columns."""
    score = free_name(docs, "score")
    return svm_scores(docs, labels, keep=tuple(docs.columns), name=score).where(F.col(score) >= least).drop(score)


def base_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated five-word windows."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    ids: dict[bytes, int] = {}
    order = np.array([ids.setdefault(w, len(ids)) for w in words], np.int64)
    covered = 0
    if len(order) > 5:
        code = order[:-4]
        for i in range(1, 5):  # renumbering after each step keeps the pair codes exact
            code = np.unique(code * len(ids) + order[i:len(order) - 4 + i], return_inverse=True)[1]
        twice = np.flatnonzero(np.bincount(code)[code] > 1)
        marks = np.zeros(len(order) + 1, np.int64)
        np.add.at(marks, twice, 1)
        np.add.at(marks, twice + 5, -1)
        covered = int((marks.cumsum() > 0).sum())
    return (len(words), len(b"".join(words).decode()), sum(text.count(c) for c in (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">")),
            len(lines) - len(set(lines)), covered)


def rule_verdicts(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, keep_from: float = KEEP_FROM) -> DataFrame:
    """Counts, base_failed and kept per document; without two classes of labels only the counts decide."""
    rows, y = labelled_rows(docs, labels, word_features, None, sample)
    fitted = fit_logistic(rows, y, (2 << BITS) + 8) if len(set(y)) == 2 else None
    model = docs.sparkSession.sparkContext.broadcast(fitted)

    def judge(text: bytes):
        n, chars, symbols, lines, repeats = base_counts(text)
        failed = n < 10 or 100 * repeats > 20 * n
        score = 1.0
        if model.value is not None:
            w, bias, slope, shift = model.value
            x = word_features(text)
            score = sigmoid(slope * (w[x].sum() / np.sqrt(max(1, len(x))) + bias) + shift)
        return n, chars, symbols, lines, repeats, failed, not failed and score >= keep_from, score

    return map_texts(docs, judge, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                  "n_repeat_words long, base_failed boolean, kept boolean, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores learned from two thirds of the documents; the rest is marked held_out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = svm_scores(load_table(spark, folder, "documents"), load_table(spark, folder, "labels"), ~held_out)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    return rule_verdicts(load_table(spark, folder, "documents"), load_table(spark, folder, "labels"))
