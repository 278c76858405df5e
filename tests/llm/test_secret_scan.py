"""Secret spans against plain patterns; all credentials here are made up for the test."""

import random
import re

from civicstat.llm.secret_scan import BASE_KINDS, candidates, document_secrets_query, find_secrets

PLAIN = (
    (r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"""
     r"""|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?"""
     r"""([A-Za-z0-9+/_.=-]+)""", 2, 6),
    (r"AKIA[A-Z0-9]+", 0, 20),
    (r"[0-9a-f]+", 0, 24),
)
PIECES = ["password", "Secret", "toKen", "api_key", "APIKEY", "=", ": ", " = ", '"', "'", "é", " ",
          "ab", "abcdef", "AKIA", "AKIAABCDEFGH", "0123456789ab", "deadbeef", "Z9", "\n", "ſecret",
          "toKen=abcdefg"]


def test_base_spans_equal_plain_matches():
    rng = random.Random(2)
    for _ in range(20000):
        text = "".join(rng.choices(PIECES, k=rng.randrange(1, 14)))
        want = sorted((m.start(), k, m.end()) for k, (p, group, least) in enumerate(PLAIN)
                      for m in re.finditer(p, text) if len(m[group]) >= least)
        got = [(s["start"], s["rank"], s["end"]) for s in candidates(text) if s["rank"] < 3]
        assert got == want, repr(text)


def test_owners_tell_examples_from_live_secrets(spark):
    example, live = "password=changeme123", "token: Zq81kd02mfPw"
    mixed, copied = "Ab3dEf6hIj9kLm2nOp5qRs8t", "Zb3dEf6hIj9kLm2nOp5qRs8tU"
    rows = [(i, f"é {example} {copied}", f"s{i % 5}") for i in range(50)]
    rows += [(100, f"{live} {mixed}", "s1"), (100, f"{live} {mixed}", "s1"), (None, None, None),
             (101, "", "s2"), (102, live, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr(
        "*", "1 as value", "2 as row", "3 as secrets")
    found = find_secrets(docs).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r.secrets for r in found}
    assert [(s.start, s.end, s.repositories, s.owners, s.live) for s in by_id[7]] == [
        (2, 22, 50, 5, False)]
    assert [(s.rank, s.repositories, s.owners, s.live) for s in by_id[100]] == [
        (0, 2, 2, True), (3, 1, 1, True)]
    assert by_id[None] == by_id[101] == []
    assert find_secrets(docs.limit(0)).collect() == []


def test_digest_columns(spark, scratch):
    rows = [(1, "secret=abcdefg", "a"), (2, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(
        f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in document_secrets_query(spark, scratch).collect()}
    assert found[1].spans == "assign:0:14" and found[1].n_assign == 1 and found[2].spans == ""
    assert found[2].base_sha256.startswith("e3b0c44298fc1c14") and len(BASE_KINDS) == 3
