import hashlib
import re
from collections import Counter

import pytest

from revcycle.llm import copies
from revcycle.llm.copies import find_copies

TEXTS = ["a b", "a \t\n b", " a b", "a b ", "", None, "é" * 50, "é" * 49 + "è", "word " * 40, "word\n" * 40, "word " * 39 + "wore ",
         "ab" * 8, "ab" * 16, " ", "x"]


def plain_verdicts(rows):
    """Counter of the expected rows, by grouping whole texts."""
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    found = []
    for text, ids in groups.items():
        ids.sort(key=lambda i: (i is None, i))
        found += [(i, ids[0], len(ids), k == 0, hashlib.sha256(text.encode()).hexdigest()) for k, i in enumerate(ids)]
    return Counter(found)


# small primes make unlike texts share fingerprints; small chunks cut every text
@pytest.mark.parametrize("primes,chunk", [(copies.PRIMES, copies.CHUNK_CHARS), (copies.PRIMES, 16), ((2, 3), 16), ((1, 1), 7)])
def test_copies_equal_plain_grouping(spark, monkeypatch, primes, chunk):
    monkeypatch.setattr(copies, "COPIES_PER_TASK", 3)
    rows = [(3 * k % 50, text) for k, text in enumerate(TEXTS * 3)] + [(None, "x"), (None, "y"), (7, "twice"), (7, "twice")]
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id int, text string, chars int, print string")
    assert Counter(map(tuple, find_copies(documents, chunk_chars=chunk, primes=primes).collect())) == plain_verdicts(rows)


def test_long_text(spark):
    long = "ab c" * 500_000
    documents = spark.createDataFrame([(1, long), (2, long + "d"), (3, long.replace(" ", "\n"))], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id) for r in find_copies(documents).collect()} == {(1, 1), (2, 2), (3, 1)}


def test_no_documents(spark):
    assert find_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
