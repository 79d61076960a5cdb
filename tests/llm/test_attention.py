import math
import os
from collections import Counter

import numpy as np
import pytest

from revcycle.llm import attention, scoring
from revcycle.llm.attention import HEAD, STRIDE, WINDOW, AttentionModel
from revcycle.llm.packing import default_tokenizer

VOCABULARY = 60


@pytest.fixture(scope="module")
def trained():
    rng = np.random.default_rng(2)
    texts = [np.cumsum(rng.integers(1, 3, n)) % VOCABULARY for n in (1, 2, 90, 127, 128, 129, 224, 225, 700)]
    model = AttentionModel(np.bincount(np.concatenate(texts), minlength=VOCABULARY).astype(float))
    model.learn(texts)
    return model, texts


def plain_chances(model, before):
    """Chance of every id after the ids ``before``, computed for this one place."""
    size = model.size
    x = model.weights[before].astype(float)
    layer = model.weights[size + 1:].astype(float)
    query, keys, values = layer[:HEAD] @ x[-1], x @ layer[HEAD:2 * HEAD].T, x @ layer[2 * HEAD:3 * HEAD].T
    look = np.exp(keys @ query / math.sqrt(HEAD) - attention.FADE * np.arange(len(x))[::-1])
    states = np.exp(x[-1] + (look / look.sum()) @ values @ layer[3 * HEAD:-1] + layer[-1])
    return model.chances() @ (states / states.sum())


def test_scores_equal_a_token_by_token_version(trained):
    model, texts = trained
    expected = []
    for text in texts:
        inputs, total = [model.size, *text[:-1]], 0.0
        for place, token in enumerate(text):
            window = max(0, -(-(place + 1 - WINDOW) // STRIDE))  # the first window that reaches the token
            chances = plain_chances(model, inputs[window * STRIDE:place + 1])
            assert chances.sum() == pytest.approx(1, abs=1e-4)
            total += math.log10(chances[token])
        expected.append(total)
    assert np.allclose(model.score(texts), expected, rtol=1e-4, atol=1e-3)


def test_scores_do_not_depend_on_the_other_texts(trained):
    model, texts = trained
    assert np.allclose(model.score(texts), [model.score([t])[0] for t in texts], rtol=1e-5, atol=1e-4)


def test_large_weights_do_not_overflow(trained):
    model, texts = trained
    steep = AttentionModel(model.share.astype(float))
    steep.weights *= 100
    assert np.isfinite(steep.score(texts)).all()


def test_gradients_equal_differences(trained, monkeypatch):
    model, texts = trained
    text = [texts[-1][:100]]
    found = {}
    monkeypatch.setattr(AttentionModel, "_step", lambda self, rows, gradient, rate: found.update(zip(rows.tolist(), gradient)))
    before = model.counts.copy()
    model.learn(text)
    model.counts[:] = before
    for row in (int(text[0][3]), model.size, *range(model.size + 1, len(model.weights), 5), len(model.weights) - 1):
        old, losses = model.weights[row, 4], []
        for change in (0.02, -0.02):
            model.weights[row, 4] = old + change
            losses.append(-model.score(text)[0] * math.log(10))
        model.weights[row, 4] = old
        assert (losses[0] - losses[1]) / 0.04 == pytest.approx(found[row][4], rel=0.03, abs=0.03)


def test_every_text_is_learned_from_once(spark):
    rng = np.random.default_rng(7)
    texts = [rng.integers(0, VOCABULARY, rng.integers(1, 300)) for _ in range(200)]
    rows = spark.createDataFrame([(t.tolist(),) for t in texts], "ids array<int>").repartition(4)
    frequency = np.bincount(np.concatenate(texts), minlength=VOCABULARY).astype(float)
    model = AttentionModel(frequency)
    scoring._learn_share(rows, model)
    assert model.uses[-1] == frequency.sum()
    assert np.allclose((model.counts - AttentionModel(frequency).counts).sum(1), frequency, rtol=1e-2)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_held_out_texts_are_likelier_than_by_pair_counts(spark):
    documents = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet").selectExpr("doc_id", "coalesce(text, '') AS _text")
    rows = scoring.tokenized(documents, default_tokenizer())
    known, held_out = ([np.array(r.ids) for r in rows.where(f"pmod(doc_id, 7) {sign} 2").collect()] for sign in ("<>", "="))
    size = int(max(t.max() for t in known + held_out)) + 1
    single = np.bincount(np.concatenate(known), minlength=size) + 0.1
    pairs = Counter(p for t in known for p in zip(t[:-1].tolist(), t[1:].tolist()))
    # half by counts of ids, half by counts of pairs
    expected = sum(math.log10(single[b] / single.sum() / 2 + pairs[a, b] / single[a] / 2)
                   for t in held_out for a, b in zip([size - 1, *t[:-1].tolist()], t.tolist()))
    model = scoring.train(rows.where("pmod(doc_id, 7) <> 2"), single)
    assert model.score(held_out).sum() > expected
