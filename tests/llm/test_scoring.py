import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revcycle.llm import scoring
from revcycle.llm.packing import default_tokenizer


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_base_scores_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(scoring, "FREQUENT_WORDS", 50)  # so that rare words take the join
    texts = [None, "", "the Cat sat", "the cat", "a dog", "the the unseen"] + [f"w{k % 7} the x{k}" for k in range(60)]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(None, "the cat", "x"), (3, "the cat", "x")]
    documents = spark.createDataFrame(rows, "doc_id int, text string, score string")
    held_out = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))
    found = scoring.score_texts(documents, held_out, default_tokenizer()).collect()
    tokens = [(i, [*(t or "").lower().split(), None]) for i, t, _ in rows]
    counts = Counter(w for i, t in tokens if i is None or i % 5 for w in t)
    total = sum(counts.values())
    expected = [(i, len(t), sum(w in counts for w in t), total,
                 round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t), 6)) for i, t in tokens]
    assert sorted(map(repr, ((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found))) == sorted(
        map(repr, expected))
    assert all(r.score < 0 for r in found)
    long = spark.createDataFrame([(1, "a long text " * 100_000), (2, "a long text")], "doc_id int, text string")
    scores = {r.doc_id: r.score for r in scoring.score_texts(long, F.col("doc_id") == 2, default_tokenizer()).collect()}
    assert scores[1] < scores[2] < 0
    assert scoring.score_texts(documents.limit(0), held_out, default_tokenizer()).count() == 0
