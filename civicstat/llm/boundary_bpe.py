"""Byte-level BPE encoding and decoding with forced boundaries.

A byte pair that occurs inside no token of the vocabulary always has a token
boundary between its bytes. Texts are cut at such pairs, each fragment is
encoded on its own, and the ids are put together again: the result equals
that of encoding the whole text. Fragments repeat, so a worker remembers the
ids of those it has seen and encodes only new ones.

Cuts are made in front of ASCII white space that follows a character other
than white space, unless some token holds that character's last byte right
before white space. There the vocabulary forces a boundary and the tokenizer's
split pattern, which looks ahead from white space only, sees the same
surroundings on both sides of the cut.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.llm.common import read_table, with_text_results

ASCII_SPACES = " \t\n\r\x0b\x0c"
# Memory for remembered fragments in a worker, in bytes, before it starts
# afresh; results do not depend on it.
REMEMBERED_BYTES = 100_000_000
# What Python adds to each remembered fragment and its ids, about.
BYTES_PER_ENTRY = 180


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others take the code
    points from 256 on, in order.
    """
    own = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173}
    moved = (b for b in range(256) if b not in own)
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(moved)}


def unsure_ends(tokens: list[bytes]) -> bytes:
    """Bytes other than ASCII white space that a token holds right before ASCII white space."""
    spaces = ASCII_SPACES.encode()
    return bytes(sorted({a for t in tokens for a, b in zip(t, t[1:])
                         if b in spaces and a not in spaces}))


class BoundaryCodec:
    """Encodes and decodes whole texts as the tokenizer file at ``path`` defines."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = {i: t.content.encode() for i, t in
                   self.tokenizer.get_added_tokens_decoder().items()}
        of = byte_characters()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.bytes_of = [b""] * self.tokenizer.get_vocab_size()
        for token, i in vocabulary.items():
            self.bytes_of[i] = special.get(i) or bytes(of[c] for c in token)
        for i, content in special.items():
            self.bytes_of[i] = content
        # White space, other characters, and on over white space that is no place to cut.
        self.fragments = re.compile(rf"\s*\S+(?:[^\S{ASCII_SPACES}]\s*\S*)*|\s+")
        self.joinable = re.compile(rf"[{ASCII_SPACES}](?s:.*)\S")
        self.ends = unsure_ends(self.bytes_of)
        self.unsure = re.compile(b"[%s][%s]" % (re.escape(self.ends), ASCII_SPACES.encode())
                                 if self.ends else b"(?!)")
        self.known: dict[str, bytes] = {}
        self.used = 0

    def split(self, text: str) -> list[str]:
        """``text`` in fragments that are encoded independently."""
        parts = self.fragments.findall(text)
        if not self.unsure.search(text.encode()):
            return parts
        groups, whole = [], True
        for part in parts:
            if whole:
                groups.append([])
            groups[-1].append(part)
            whole = part[-1].encode()[-1] not in self.ends
        return ["".join(g) for g in groups]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=np.int32) for e in found]

    def _learn(self, new: list[str]) -> None:
        """Encode new fragments; those that begin and end at forced boundaries go in one text."""
        joined, alone = [], []
        for f in new:
            sure = self.joinable.fullmatch(f) and f[-1].encode()[-1] not in self.ends
            (joined if sure else alone).append(f)
        if joined:
            ids = self._encode(["".join(joined)])[0]
            ends = np.cumsum([len(self.bytes_of[i]) for i in ids.tolist()])
            cuts = np.searchsorted(ends, np.cumsum([len(f.encode()) for f in joined])) + 1
            for f, a, b in zip(joined, [0, *cuts[:-1].tolist()], cuts.tolist()):
                self.known[f] = ids[a:b].tobytes()
        for f, ids in zip(alone, self._encode(alone)):
            self.known[f] = ids.tobytes()
        self.used += sum(BYTES_PER_ENTRY + len(f) + len(self.known[f]) for f in new)

    def encode(self, text: str) -> bytes:
        """The token ids of ``text`` as packed 32-bit integers."""
        parts = self.split(text)
        try:
            return b"".join(map(self.known.__getitem__, parts))
        except KeyError:
            if self.used > REMEMBERED_BYTES:
                self.known.clear()
                self.used = 0
            self._learn([f for f in dict.fromkeys(parts) if f not in self.known])
            return b"".join(map(self.known.__getitem__, parts))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@functools.cache
def codec(path: str) -> BoundaryCodec:
    """One codec for all tasks of a worker."""
    return BoundaryCodec(path)


def _id_lists(packed: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
    values = pa.array(np.frombuffer(b"".join(packed), dtype=np.int32))
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of every whole text, without added special tokens.

    Null and empty texts get an empty list. Other columns, null ids and
    repeated rows pass through; an earlier ``ids`` column is replaced.
    """
    def start():
        encode = codec(tokenizer_path).encode
        return lambda texts: [_id_lists([encode(t) for t in texts])]

    return with_text_results(docs, text_col, start, "ids array<int>")


def encode_and_decode(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Add ``ids`` as :func:`encode_texts` does, and ``decoded``, the text that they decode to.

    Both happen in one pass, so that a round trip can be verified at the cost
    of a single transfer of the texts.
    """
    def start():
        own = codec(tokenizer_path)

        def both(texts: list[str]) -> list[pa.Array]:
            packed = [own.encode(t) for t in texts]
            decoded = [own.decode(np.frombuffer(p, dtype=np.int32).tolist()) for p in packed]
            return [_id_lists(packed), pa.array(decoded, pa.string())]

        return both

    return with_text_results(docs, text_col, start, "ids array<int>, decoded string")


def encode_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_and_decode(docs, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
