"""Prepare a document collection for language-model training.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the source
tables, and works on all documents that the stage before it kept. Stages are
written as Parquet and read again in between, so a lost executor never costs
more than the stage at hand. All stages but the last return the columns of
``docs``; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from civicstat.llm import boundary_bpe, jaccard_join, line_dedup, quality, source_mix
from civicstat.llm.common import read_table, work_table


def reject_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null and empty texts are scored as empty and stay or go by that score.
    Rows that repeat, and rows without an id, are judged by their text alone.
    """
    model = quality.train(docs, read_table(spark, folder, "labels"))
    return quality.with_quality(docs, model).where(
        f"score >= {quality.ACCEPTED_FROM}").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep each line that repeats across documents in the first of them only.

    Every row stays, with an empty text if all its lines are repeats; null texts
    count as empty. Rows that share an id count as one document.
    """
    return line_dedup.drop_repeated_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word runs.

    The smallest id of a group stays. Texts without words, null ones included,
    are copies of each other; of repeated rows one stays; rows without an id stay.
    """
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights.

    Documents without a source form a source of their own; texts without words
    are taken at their source's rate. The same rows always give the same mix.
    """
    return source_mix.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as often as the mix takes it; none for null and empty texts."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return boundary_bpe.encode_texts(docs, path).select("doc_id", "source", "ids")


STAGES = [
    ("quality", reject_poor_quality),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = work_table(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, folder)
