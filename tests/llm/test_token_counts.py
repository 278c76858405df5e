"""Cached token counts against the sentencepiece library on whole texts."""

import os
import random

from sentencepiece import SentencePieceProcessor

from civicstat.llm.token_counts import PieceCounter, count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PIECES = ["a", "the", " ", " ", "  ", "   ", "\n", "\t", "été", "▁", "<s>", "</s>", "<0x0A>",
          "漢字", "🙂", "　", "12", "!!", "xyz" * 50, " ", "<unk>"]


def test_word_sums_equal_whole_texts():
    own, library = PieceCounter(PATH), SentencePieceProcessor(model_file=PATH)
    rng = random.Random(3)
    texts = ["", " ", "  ", "a ", " a", "a  ", "▁", "\n", " \n "]
    texts += ["".join(rng.choices(PIECES, k=rng.randrange(1, 30))) for _ in range(3000)]
    for text in texts:
        assert own.count(text.replace("▁", " ")) == len(library.encode(text)), repr(text)


def test_cache_is_used_and_extended(spark, scratch):
    rows = [(1, "a b c", "x"), (2, "a b c", None), (2, "other words", None), (None, None, "y"),
            (4, "", "z"), (4, "", "z"), (5, "a▁b c", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    cache = f"{scratch}/cache"
    library = SentencePieceProcessor(model_file=PATH)
    want = sorted((i or 0, len((t or "").encode()), len(library.encode(t or "")))
                  for i, t, _ in rows)

    def counts():
        return sorted((r.doc_id or 0, r.n_bytes, r.n_tokens)
                      for r in count_tokens(docs, PATH, cache).collect())

    assert counts() == want
    assert spark.read.parquet(cache).count() == 3
    assert counts() == want
    assert spark.read.parquet(cache).count() == 3
    assert count_tokens(docs.limit(0), PATH, cache).collect() == []
