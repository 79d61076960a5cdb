import random
from collections import Counter
from math import log1p

import numpy as np
import pyarrow as pa
import pytest

from revcycle.llm import decontamination
from revcycle.llm.decontamination import ItemIndex, Statistics, find_leaks
from revcycle.llm.words import hash_words


def tables(spark):
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(400)] + ["the", "of", "and"] * 60

    def words(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    items = [(k, words(15 + k % 60).capitalize() + ". " + words(6) + ".") for k in range(120)]
    documents, expected = [], set()
    for k in range(200):
        parts = [words(rng.randrange(300))]
        for item in rng.sample(range(120), rng.choice([0, 0, 1, 2])):
            parts += [items[item][1].upper() if k % 2 else items[item][1], words(rng.randrange(100))]
            expected.add((k, str(item)))
        documents.append((k, " ".join(parts)))
    documents += [(1000, None), (1001, ""), (1002, items[3][1].split(". ")[0]), (1003, items[3][1] * 2000)]
    expected.add((1003, "3"))
    odd_items = [(None, None), (500, ""), (501, "  ")]
    return (spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id int, text string, leaks string"),
            spark.createDataFrame(items + odd_items, "item_id int, text string"), expected)


def test_every_planted_item_is_found_and_no_other(spark, monkeypatch):
    documents, items, expected = tables(spark)
    scores = []
    for size in (50_000, 80):  # in one index and in several
        monkeypatch.setattr(decontamination, "ITEMS_PER_INDEX", size)
        rows = find_leaks(documents, items, ["doc_id"]).collect()
        assert len(rows) == documents.count()
        assert {(r.doc_id, leak.item_id) for r in rows for leak in r.leaks} == expected
        scores.append({(r.doc_id, leak.item_id): leak.score for r in rows for leak in r.leaks})
    assert scores[1] == pytest.approx(scores[0])


def test_skipping_by_bounds_equals_scoring_every_item():
    rng = random.Random(8)
    vocabulary = [f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(3000)]
    items = [rng.choices(vocabulary, k=rng.randrange(4, 40)) for _ in range(150)]
    texts = [[w for _ in range(3) for w in rng.choice(items)[:rng.randrange(40)] + rng.choices(vocabulary, k=rng.randrange(90))]
             for _ in range(60)] + [[]]
    in_items, mean = Counter(w for item in items for w in set(item)), sum(map(len, items)) / len(items)

    def impacts(item):
        impact = {w: log1p((len(items) - in_items[w] + 0.5) / (in_items[w] + 0.5)) * n * 2.2
                  / (n + 1.2 * (0.25 + 0.75 * len(item) / mean)) for w, n in Counter(item).items()}
        return {w: x / sum(impact.values()) for w, x in impact.items()}

    weights = [impacts(item) for item in items]
    expected = {}
    for row, text in enumerate(texts):
        for begin in range(-64, len(text), 64):  # passages are two halves of 64 words
            passage = set(text[max(0, begin):begin + 128])
            for item, weight in enumerate(weights):
                score = sum(x for w, x in weight.items() if w in passage)
                if score >= 0.5:
                    expected[row, item] = max(score, expected.get((row, item), 0))

    names = sorted(in_items)
    hashes = hash_words(pa.array([" ".join(names)]))[0].view(np.int64)
    order = np.argsort(hashes)
    statistics = Statistics(len(items), mean, hashes[order], np.array([in_items[n] for n in names])[order])
    found = {}
    for row, item, score in zip(*ItemIndex([" ".join(i) for i in items], statistics).retrieve(*hash_words(pa.array(map(" ".join, texts))))):
        found[row, item] = max(score, found.get((row, item), 0))
    assert len(expected) > 100 and found == pytest.approx(expected)


def test_short_answers_are_found_with_marks_or_a_changed_word(spark):
    question = " ".join(f"q{k}" for k in range(20))
    items = spark.createDataFrame([(1, f"{question}. Red green blue.")], "item_id int, text string")
    texts = {  # made up for the test, with marks as damaged text has them
        1: f"a b {question}. Red green blue.*** c&&& d", 2: f'a "{question}." (Red) green, blue', 3: f"a {question}. Red grey blue. c",
        4: f"a {question}. c d e f g h red green", 5: f"a {question}.", 6: "Red green blue."}
    documents = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    assert {r.doc_id for r in find_leaks(documents, items, ["doc_id"]).collect() if r.leaks} == {1, 2, 3}


def test_empty_tables(spark):
    documents, items, _ = tables(spark)
    assert all(not r.leaks for r in find_leaks(documents, items.limit(0), ["doc_id"]).collect())
    assert find_leaks(documents.limit(0), items, ["doc_id"]).count() == 0
