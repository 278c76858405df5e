"""Find secrets in whole texts and tell live-looking ones from widely copied examples.

Patterns find candidates: assigned passwords and tokens, access keys, long
hex strings and, as further candidates, long mixed strings of any kind. The
candidates' digests are then counted over the whole collection by the
distinct repositories and owners that hold them. A value that many owners
share is an example that was copied; one that few hold looks live. Further
candidates are reported as secrets only if they look live.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.llm.common import read_table, with_text_results, work_table

KINDS = ("assign", "access", "hex", "mixed")
BASE_KINDS = KINDS[:3]
ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
SHORTEST_ASSIGNED = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Long strings with lower-case and upper-case letters and at least two digits.
MIXED = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9][A-Za-z+/_-]*[0-9])"
                   r"(?=[0-9A-Z+/_-]*[a-z])(?=[0-9a-z+/_-]*[A-Z])[A-Za-z0-9+/_-]{24,}")
CANDIDATES = "array<struct<start:int,rank:int,end:int,value:string>>"


def candidates(text: str) -> list[dict]:
    """Candidate secrets of one text; spans count code points, the end is exclusive."""
    found = []
    lowered = text.lower()
    if any(w in lowered for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text)
                  if len(m[2]) >= SHORTEST_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    base = list(found)
    found += [(m.start(), 3, m.end(), m[0]) for m in MIXED.finditer(text)
              if not any(a < m.end() and m.start() < b for a, _, b, _ in base)]
    return [dict(zip(("start", "rank", "end", "value"), x)) for x in sorted(found)]


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of spans ``(start, rank, end)``, by start and kind, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(names, s["rank"] + 1), s["start"].cast("string"),
        s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 repository_col: str = "doc_id", owner_col: str = "source",
                 most_owners: int = 2) -> DataFrame:
    """One row per row of ``docs``: its id and ``secrets``.

    Each secret has its span (``start``, ``end``, ``rank`` of its kind in
    ``KINDS``), ``repositories`` and ``owners`` that hold the same value, and
    ``live``: at most ``most_owners`` owners hold it. Null texts are empty;
    a null repository or owner counts as one of its own. Ids may be null or
    repeated. Other columns are left out.
    """
    def start():
        kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()),
                                   ("end", pa.int32()), ("value", pa.string())]))
        return lambda texts: [pa.array([candidates(t) for t in texts], kind)]

    scanned = with_text_results(
        docs.select(F.col(id_col).alias("id"), F.col(repository_col).alias("repository"),
                    F.col(owner_col).alias("owner"), F.col(text_col).alias("text")),
        "text", start, f"found {CANDIDATES}")
    digest = lambda s: F.struct(s["start"], s["rank"], s["end"],
                                F.unhex(F.sha2(s["value"], 256)).alias("value"))
    # The row number names a row from here on; it is fixed by writing it.
    rows = work_table(scanned.select(
        F.monotonically_increasing_id().alias("row"), "id", "repository", "owner",
        F.transform("found", digest).alias("found")), "secret-candidates")
    single = rows.select("row", "repository", "owner", F.explode("found").alias("span")).select(
        "row", "repository", "owner", "span", F.col("span.value").alias("value"))
    # Repeats collapse before each shuffle, so a value that is everywhere costs little.
    held = (
        single.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
        .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("value").agg(F.sum("repositories").alias("repositories"),
                              F.count(F.lit(1)).alias("owners"))
    )
    held = work_table(held, "secret-holders")
    secret = F.struct("span.start", "span.rank", "span.end", "repositories", "owners",
                      (F.col("owners") <= most_owners).alias("live"))
    secrets = single.join(held, "value").where(
        (F.col("span.rank") < len(BASE_KINDS)) | (F.col("owners") <= most_owners)
    ).groupBy("row").agg(F.array_sort(F.collect_list(secret)).alias("secrets"))
    none = F.array().cast(secrets.schema["secrets"].dataType)
    return rows.select("row", "id").join(secrets, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("secrets", none).alias("secrets"))


def document_secrets_query(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of the secrets of every document."""
    found = find_secrets(read_table(spark, folder, "documents"))
    span = lambda s: F.struct(s["start"], s["rank"], s["end"])
    spans = F.transform("secrets", span)
    of_kind = lambda k: F.size(F.filter("secrets", lambda s: s["rank"] == k)).cast("long")
    base = F.filter(spans, lambda s: s["rank"] < len(BASE_KINDS))
    return found.select(
        "doc_id", *[of_kind(k).alias(f"n_{name}") for k, name in enumerate(BASE_KINDS)],
        F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(spans).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))
