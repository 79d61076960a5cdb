import os
import zlib
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revcycle.llm.packing import WordTokenizer, best_fit_decreasing, default_tokenizer, lower_bound, pack, tokenize
from revcycle.llm.tables import written


def fewest(lengths, capacity):
    """Exact optimum by splitting off every subset that fits."""
    if not lengths:
        return 0
    first, rest = lengths[0], lengths[1:]
    best = len(lengths)
    for n in range(len(rest) + 1):
        for others in combinations(range(len(rest)), n):
            if first + sum(rest[k] for k in others) <= capacity:
                best = min(best, 1 + fewest([x for k, x in enumerate(rest) if k not in others], capacity))
    return best


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=7))
def test_bound_never_exceeds_the_optimum(lengths):
    array = np.array(lengths)
    sequence, offset = best_fit_decreasing(array, 20)
    used = sequence.max() + 1
    assert lower_bound(array, 20) <= fewest(lengths, 20) <= used
    for number in range(used):
        own = sequence == number
        order = np.argsort(offset[own])
        ends = np.cumsum(array[own][order])
        assert offset[own][order].tolist() == [0, *ends[:-1]] and ends[-1] <= 20


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_ids_of_parts_are_the_ids_of_the_text():
    words = WordTokenizer(default_tokenizer(), cached_words=20)
    for text in ["", "  ", "Hello  WORLD!!\n\tit's 3.14\u00a0é e\u0301 \x1c<|endoftext|> a", "na\u00efve caf\u00e9's " * 50, "\n\n x"]:
        assert words.encode([text])[0].tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_every_token_has_one_place(spark):
    rows = [(k, "some words here " * (k % 40)) for k in range(400)] + [(None, None), (7, "x " * 700), (7, "x " * 700)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("text", "body")
    pieces = written(tokenize(documents, default_tokenizer(), text="body", capacity=128), "pieces")
    packed = pack(pieces, 128, pieces_per_partition=100).toPandas()
    assert sorted(packed["length"]) == sorted(pieces.toPandas()["length"])
    assert all(zlib.crc32(np.array(ids, "<u4").tobytes()) == crc for ids, crc in zip(packed.ids, packed.ids_crc32))
    placed = packed.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id")["length"].cumsum()
    assert (ends - placed["length"] == placed["offset"]).all() and ends.max() <= 128
    # best-fit decreasing needs at most 11/9 of the optimum and one sequence more, in each of the five partitions
    assert packed.sequence_id.nunique() <= lower_bound(packed["length"].to_numpy(), 128) * 11 / 9 + 5
    assert packed[packed.doc_id.isna()]["length"].tolist() == [1]
    assert pack(pieces.limit(0), 128).count() == 0
