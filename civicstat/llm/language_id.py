"""Language identification by multinomial naive Bayes over hashed character n-grams.

Counting runs on all training rows: each task counts hashed 1- to 3-grams
per language and Spark adds the counts up. The log-probabilities form one
matrix of fixed width per language, which is broadcast. Texts are scored in
batches with numpy: only the matrix rows of n-grams that occur are looked up,
for many texts at a time.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.llm.common import ROWS_AT_A_TIME, read_table, with_text_results

# Width of the hashed n-gram space. With L languages the model has L times
# as many numbers, whatever the size of the collection.
BUCKETS = 1 << 15
UNDETERMINED = "und"
# Letters, and a few other characters such as fractions and superscripts.
LETTER_LIKE = re.compile(r"[^\W\d_]")
# Characters that are hashed at a time; bounds memory for very long texts.
CHUNK = 1 << 20
# Looked-up probabilities held at a time while scoring.
LOOKUPS = 1 << 20


def has_letter(text: str) -> bool:
    return any(c[0].isalpha() for c in LETTER_LIKE.finditer(text))


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed 1-, 2- and 3-gram of the lower-cased text occurs."""
    counts = np.zeros(BUCKETS)
    text = f" {text.lower()} "
    for first in range(0, len(text), CHUNK):
        part = text[first:first + CHUNK + 2].encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(part, dtype=np.uint32)
        grams, last = codes, min(CHUNK, len(text) - first)
        for size in (1, 2, 3):
            if size > 1:
                grams = grams[:-1] * np.uint32(0x01000193) + codes[size - 1:]
            hashed = (grams[:last] + np.uint32(size)) * np.uint32(0x9E3779B1) >> np.uint32(17)
            counts += np.bincount(hashed, minlength=BUCKETS)
    return counts


class LanguageModel:
    """``log_probabilities`` has a row for each language, ``prior`` its log share of texts."""

    def __init__(self, languages: list[str], log_probabilities: np.ndarray, prior: np.ndarray):
        self.languages = languages
        self.columns = np.ascontiguousarray(log_probabilities.T)
        self.prior = prior

    def _add_scores(self, scores: np.ndarray, pieces: list[tuple[int, str, int]]) -> None:
        """Add the log-probabilities of all n-grams of ``pieces``: text number, characters, n-grams begun."""
        texts, parts, begun = zip(*pieces)
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        sizes = np.array([len(p) for p in parts])
        starts = np.cumsum(sizes) - sizes
        left = np.repeat(starts + sizes, sizes) - np.arange(len(codes))
        begins = np.arange(len(codes)) < np.repeat(starts + begun, sizes)
        grams = codes
        for size in (1, 2, 3):
            if size > 1:
                grams = grams[:-1] * np.uint32(0x01000193) + codes[size - 1:]
            hashed = (grams + np.uint32(size)) * np.uint32(0x9E3779B1) >> np.uint32(17)
            at = np.flatnonzero(begins[:len(grams)] & (left[:len(grams)] >= size))
            found = np.zeros((len(codes), len(self.languages)))
            found[at] = self.columns[hashed[at]]
            np.add.at(scores, np.array(texts), np.add.reduceat(found, starts))

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Each text's likeliest language and its probability; ``und`` and 0 without letters."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        most = max(1, LOOKUPS // len(self.languages))
        scores, pieces, held = np.tile(self.prior, (len(texts), 1)), [], 0
        known = [has_letter(text) for text in texts]
        for i, text in enumerate(texts):
            text = f" {text.lower()} " if known[i] else ""
            for first in range(0, len(text), most):
                part = text[first:first + most + 2]
                pieces.append((i, part, min(most, len(text) - first)))
                held += len(part)
                if held >= most:
                    self._add_scores(scores, pieces)
                    pieces, held = [], 0
        if pieces:
            self._add_scores(scores, pieces)
        best = scores.argmax(axis=1)
        sure = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        return [(self.languages[b], float(p)) if letters else (UNDETERMINED, 0.0)
                for b, p, letters in zip(best.tolist(), sure, known)]


def train(examples: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all rows that have a language; null texts count as empty."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, texts = defaultdict(lambda: np.zeros(BUCKETS)), defaultdict(int)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(first, ROWS_AT_A_TIME).to_pydict()
                for text, lang in zip(part["text"], part["lang"]):
                    grams[lang] += gram_counts(text or "")
                    texts[lang] += 1
        for lang, counts in grams.items():
            used = np.flatnonzero(counts)
            # Bucket -1 holds the number of texts.
            buckets, n = np.append(used, -1), np.append(counts[used], texts[lang])
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(buckets), pa.string()), pa.array(buckets, pa.int32()),
                 pa.array(n, pa.float64())], names=["lang", "bucket", "n"])

    rows = examples.where(F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    found = rows.mapInArrow(count, "lang string, bucket int, n double").groupBy(
        "lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(found["lang"].to_pylist()))
    table = np.zeros((len(languages), BUCKETS + 1))
    row_of = {lang: i for i, lang in enumerate(languages)}
    table[[row_of[x] for x in found["lang"].to_pylist()], found["bucket"].to_numpy()] = (
        found["n"].to_numpy())
    grams, texts = table[:, :-1] + 0.5, table[:, -1]
    return LanguageModel(languages, np.log(grams / grams.sum(axis=1, keepdims=True)),
                         np.log(texts / max(texts.sum(), 1)) if languages else texts)


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its probability) for every whole text.

    Texts that are null or have no letter get ``und`` and score 0. Columns of
    these names are replaced; null ids and repeated rows pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        def score(texts: list[str]) -> list[pa.Array]:
            found = shared.value.predict(texts)
            return [pa.array([x for x, _ in found], pa.string()),
                    pa.array([p for _, p in found], pa.float64())]

        return score

    return with_text_results(docs, text_col, start, "lang_pred string, score double")


def document_languages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    model = train(docs.where(~F.col("held_out")))
    return with_language(docs.select("doc_id", "held_out", "text"), model).drop("text")
