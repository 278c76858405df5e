"""Quality classifier: support vectors over naive Bayes features.

Features are the n-grams that a text has: runs of words, and runs of word
shapes (letter case, digits, marks, repetition), which carry over to words
never seen. Each indicator is scaled by its log-count ratio between the
classes, and a linear hinge-loss model is fitted by dual coordinate descent.
A logistic curve turns margins into probabilities.

The model is fitted on a bounded sample of labelled texts; scoring reads
every whole text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.llm.common import mixed, read_table, with_text_results, word_codes, work_table

FEATURE_BITS = 18
# Labelled texts that the model is fitted on at most, about.
MAX_EXAMPLES = 8000
# Texts whose probability of quality is below this are rejected.
ACCEPTED_FROM = 0.3

LETTERS, DIGITS, REPEATED = re.compile(r"[^\W\d_]+"), re.compile(r"\d+"), np.uint64(1)
REMEMBERED_SHAPES = 500_000


def shape(word: str) -> str:
    """The word with its letters reduced to their case and digits to one; marks stay."""
    case = lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "B" if m[0][0].isupper() else "a"
    return DIGITS.sub("0", LETTERS.sub(case, word))


class _Shapes(dict):
    def __missing__(self, word: str) -> str:
        self[word] = found = shape(word)
        return found


_shapes = _Shapes()


def features(text: str) -> np.ndarray:
    """Numbers of the distinct n-grams that the text has."""
    words = text.split()
    if not words:
        return np.zeros(0, dtype=np.int64)
    if len(_shapes) > REMEMBERED_SHAPES:
        _shapes.clear()
    codes = word_codes(words)
    shapes = word_codes(list(map(_shapes.__getitem__, words)))
    shapes[1:][codes[1:] == codes[:-1]] = REPEATED
    found = [mixed(codes)]
    for series, sizes in ((codes, (2,)), (shapes, (1, 2, 3))):
        for size in sizes:
            grams = np.full(max(0, len(series) - size + 1), 7 * size + (series is shapes), np.uint64)
            for i in range(size):
                grams = mixed(grams * np.uint64(31) + series[i:i + len(grams)])
            found.append(grams)
    numbers = (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    last = np.empty(1 << FEATURE_BITS, dtype=np.int64)
    last[numbers] = np.arange(len(numbers))
    return numbers[last[numbers] == np.arange(len(numbers))]


def log_count_ratios(examples: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How much more often each feature occurs in texts of label 1, as a log."""
    counts = [np.ones(1 << FEATURE_BITS), np.ones(1 << FEATURE_BITS)]
    for found, label in zip(examples, labels.tolist()):
        counts[label][found] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def dual_coordinate_descent(examples: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray,
                            cost: float = 1.0, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear hinge-loss model over scaled indicators of length 1."""
    rng = np.random.default_rng(0)
    values = [scaled(ratios[found]) for found in examples]
    signs, dual = np.where(labels == 1, 1.0, -1.0), np.zeros(len(labels))
    weights, bias = np.zeros(len(ratios)), 0.0
    for _ in range(rounds):
        for i in rng.permutation(len(labels)).tolist():
            found, x, sign = examples[i], values[i], signs[i]
            slope = sign * (weights[found] @ x + bias) - 1
            new = min(max(dual[i] - slope / 2, 0.0), cost)
            if new != dual[i]:
                step = (new - dual[i]) * sign
                weights[found] += step * x
                bias += step
                dual[i] = new
    return weights, bias


def scaled(x: np.ndarray) -> np.ndarray:
    length = np.sqrt(x @ x)
    return x / length if length > 0 else x


def logistic_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities of label 1."""
    # Each class counts two more examples on its side and one on the other, which
    # keeps the curve from becoming a step.
    n1, n0 = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, w = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w = w - np.linalg.solve(curve, x.T @ (p - target) + 1e-3 * w)
    return float(w[0]), float(w[1])


class QualityModel:
    def __init__(self, examples: list[np.ndarray], labels: np.ndarray):
        self.share = float(labels.mean()) if len(labels) else 0.5
        self.weights = None
        if 0 < self.share < 1:
            # Every fifth text sets the curve only, so margins are those of new texts.
            held = np.arange(len(labels)) % 5 == 4
            if len(set(labels[held].tolist())) < 2 or len(set(labels[~held].tolist())) < 2:
                held = np.zeros(len(labels), dtype=bool)
            fitted = [e for e, h in zip(examples, held) if not h]
            ratios = log_count_ratios(fitted, labels[~held])
            weights, self.bias = dual_coordinate_descent(fitted, labels[~held], ratios)
            self.weights, self.ratios = weights.astype(np.float32), ratios.astype(np.float32)
            on = held if held.any() else ~held
            self.slope, self.offset = logistic_curve(
                np.array([self.margin(e) for e, h in zip(examples, on) if h]), labels[on])

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found] @ scaled(self.ratios[found])) + self.bias

    def score(self, text: str) -> float:
        """Probability of label 1; the share of label 1 where only one label was learnt."""
        if self.weights is None:
            return self.share
        at = self.slope * self.margin(features(text)) + self.offset
        return float(1 / (1 + np.exp(-np.clip(at, -30, 30))))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", max_examples: int = MAX_EXAMPLES) -> QualityModel:
    """Fit on about ``max_examples`` of the labelled texts at most, chosen by a hash of their id.

    Rows without an id or a label of 0 or 1 teach nothing; null texts are empty.
    """
    known = work_table(labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")), "labels")
    part = F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(max(known.count(), 1))) < max_examples
    chosen = F.broadcast(known.where(part))  # bounded by max_examples
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")

    def start():
        return lambda part: [pa.array([features(t) for t in part], pa.list_(pa.int64()))]

    found = with_text_results(texts, "text", start, "features array<bigint>").select(
        "id", "label", F.col("features").cast("array<int>").alias("features")).toArrow()
    found = found.sort_by("id")
    return QualityModel([np.array(x.values, dtype=np.int32) for x in found["features"]],
                        found["label"].to_numpy())


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability that the text is of quality, for every whole text.

    Null texts are scored as empty ones. A column named ``score`` is replaced;
    null ids and repeated rows pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        return lambda texts: [pa.array([shared.value.score(t) for t in texts], pa.float64())]

    return with_text_results(docs, text_col, start, "score double")


def document_quality_query(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, folder, "labels").where(~held_out))
    return with_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= ACCEPTED_FROM).cast("int").alias("predicted"))
