"""Fragment-wise encoding against the tokenizers library on whole texts."""

import os
import random

from tokenizers import Tokenizer

from civicstat.llm import boundary_bpe
from civicstat.llm.boundary_bpe import BoundaryCodec, encode_and_decode, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = ["a", "Don't", "'s", "été", "ß", "  ", "\n", "\n\n", "\t", " ", " ", " ", "\x1c",
          "\x85", "x" * 300, "12", "!!", "<|endoftext|>", "<", "|>", "漢字", "🙂", "　", "é",
          "\r\n", "\x00", "�", "the", "voilà", "à ", "\u00a0", "\u00a0 ", " fin"]
ODD = ["", " ", "   ", "\n", " a", "a ", "a  ", "a  b", "a  b", "x<|endoftext|> y",
       " <|endoftext|>", "<|endo ftext|>"]


def made_up_texts(n: int) -> list[str]:
    rng = random.Random(5)
    return ODD + ["".join(rng.choices(PIECES, k=rng.randrange(1, 40))) for _ in range(n)]


def test_equals_the_library_on_whole_texts():
    own, library = BoundaryCodec(PATH), Tokenizer.from_file(PATH)
    for text in made_up_texts(3000):
        want = library.encode(text, add_special_tokens=False).ids
        got = memoryview(own.encode(text)).cast("i").tolist()
        assert got == want, repr(text)
        assert own.decode(got) == library.decode(want, skip_special_tokens=False)


def test_texts_are_cut_at_spaces():
    own = BoundaryCodec(PATH)
    assert own.split("a  line of\ntext") == ["a", "  line", " of", "\ntext"]
    # Some tokens hold a no-break space before a space, and "à" ends with the same byte.
    assert own.split("voilà tout ici") == ["voilà tout", " ici"]


def test_a_full_memory_changes_nothing(monkeypatch):
    monkeypatch.setattr(boundary_bpe, "REMEMBERED_BYTES", 2000)
    own, library = BoundaryCodec(PATH), Tokenizer.from_file(PATH)
    for text in [*made_up_texts(200), "many words " * 50_000]:
        want = library.encode(text, add_special_tokens=False).ids
        assert memoryview(own.encode(text)).cast("i").tolist() == want
    assert own.used < 20_000


def test_decodes_ids_that_form_no_whole_character():
    own, library = BoundaryCodec(PATH), Tokenizer.from_file(PATH)
    rng = random.Random(6)
    for _ in range(300):
        ids = [rng.randrange(50257) for _ in range(6)]
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_nulls_repeats_and_clashing_columns(spark):
    rows = [(1, None, 7, "x"), (1, "a b", 7, None), (1, "a b", 7, None), (None, "", None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int, decoded string")
    out = encode_and_decode(docs, PATH)
    assert out.columns == ["doc_id", "text", "ids", "decoded"]
    got = sorted((r.doc_id or 0, r.text or "", len(r.ids), r.decoded) for r in out.collect())
    assert got == [(0, "", 0, ""), (1, "", 0, ""), (1, "a b", 2, "a b"), (1, "a b", 2, "a b")]
    assert encode_texts(docs.limit(0), PATH).collect() == []
