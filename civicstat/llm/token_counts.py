"""Token counts of whole texts through a cache keyed by digests.

A text's digest and the tokenizer's digest look up counts stored earlier.
Only distinct texts that the cache lacks are encoded, and their counts are
appended to it. The cache is a Parquet table of digests and counts; texts
are never stored.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.llm.common import read_table, text_of, with_text_results, work_table
from civicstat.session import new_work_dir
from civicstat.sinks.paths import path_exists

CACHE_SCHEMA = "tokenizer binary, content binary, n_tokens long"
# Words whose counts a worker remembers before it starts afresh; bounds its
# memory, results do not depend on it.
REMEMBERED_WORDS = 700_000
#: The mark that the tokenizer writes for a space. A text that holds the mark
#: has the same tokens as one that holds a space there.
SPACE_MARK = "▁"


class PieceCounter:
    """Counts the tokens of whole texts as the sentencepiece model at ``path`` gives them.

    No piece of the vocabulary holds a space mark behind another character,
    so no token spans the start of a word: the count of a text is the sum of
    its words' counts, each with the spaces in front. For a vocabulary that
    has such pieces, whole texts are encoded.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        spans = any(re.search(rf"[^{SPACE_MARK}]{SPACE_MARK}", p) for p in pieces)
        self.words = re.compile(r"(?s:.+)" if spans else r" +[^ ]*")
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        """Tokens of ``text``, in which spaces stand for space marks."""
        if not text:
            return 0
        # The model puts one space in front of a text; here every word has its own.
        parts = self.words.findall(" " + text)
        try:
            return sum(map(self.known.__getitem__, parts))
        except KeyError:
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
            new = [p for p in dict.fromkeys(parts) if p not in self.known]
            ids = self.model.encode([p[1:] for p in new], num_threads=1)
            # A word that is one space alone still has the model's own space in front.
            self.known.update((p, len(i) if p != " " else 1) for p, i in zip(new, ids))
            return sum(map(self.known.__getitem__, parts))


@functools.cache
def counter(path: str) -> PieceCounter:
    """One counter for all tasks of a worker."""
    return PieceCounter(path)


def content_digest(text_col: str = "text"):
    """Digest of the text as the tokenizer sees it: null as empty, space marks as spaces."""
    return F.unhex(F.sha2(F.translate(text_of(text_col), SPACE_MARK, " "), 256))


def tokenizer_digest(path: str) -> bytes:
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).digest()


def count_tokens(docs: DataFrame, model_path: str, cache_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Rows ``(id, n_bytes, n_tokens)``, one for each row of ``docs``.

    Null and empty texts have no tokens. Null ids and repeated rows stay as
    they are; other columns are left out. Counts of texts that the cache
    lacks are appended to the Parquet table at ``cache_path``, which is made
    if it does not exist.
    """
    spark = docs.sparkSession
    version = F.lit(tokenizer_digest(model_path))
    rows = work_table(docs.select(
        F.col(id_col).alias("id"), F.octet_length(text_of(text_col)).cast("long").alias("n_bytes"),
        content_digest(text_col).alias("content")), "token-count-digests")

    def cached() -> DataFrame:
        if not path_exists(spark, cache_path):
            return spark.createDataFrame([], CACHE_SCHEMA)
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
        # Two runs may have appended the same text; its count is the same.
        return stored.where(F.col("tokenizer") == version).groupBy("content").agg(
            F.first("n_tokens").alias("n_tokens"))

    # One row stands for all that hold the same text. The list is small when
    # the cache is warm, and Spark then sends it to the texts, not the reverse.
    missing = work_table(
        rows.groupBy("content").agg(F.min("id").alias("id"))
        .join(cached(), "content", "left_anti"), "token-count-misses")
    texts = docs.select(F.col(id_col).alias("id"),
                        F.translate(text_of(text_col), SPACE_MARK, " ").alias("text"))
    found = texts.join(missing, texts["id"].eqNullSafe(missing["id"]), "inner").where(
        F.unhex(F.sha2("text", 256)) == F.col("content")).select("content", "text")

    def start():
        count = counter(model_path).count
        return lambda part: [pa.array([count(t) for t in part], pa.int64())]

    counted = with_text_results(found, "text", start, "n_tokens long")
    counted = counted.dropDuplicates(["content"])  # the row that stands for a text may be repeated
    counted.select(version.alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(
        cache_path)
    # Written first, so that Spark can split the rows of a text that is everywhere.
    counts = work_table(cached(), "token-counts")
    return rows.join(counts, "content").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")


def document_token_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds 4,096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(read_table(spark, folder, "documents"), path,
                          new_work_dir(spark, "token-count-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)
