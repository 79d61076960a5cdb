"""Toxicity by a chain of linear classifiers.

Categories are predicted one after another. Each model sees which telling words a text
holds and the probabilities of the categories before it. In training these are
out-of-fold predictions, so a later model learns from what earlier ones say about
texts that they have not seen, as it will when texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.tables import read_table, with_fields
from revcycle.llm.words import distinct, hash_words, slices

TRAINING_ROWS = 10_000
WORDS_PER_CATEGORY = 400
MIN_TEXTS = 4
MIN_SURPRISE = 4.0  # standard deviations between a word's share of positive texts and that of all texts
FOLDS = 4
SALT = 1_000_003


@dataclass
class LinearModel:
    """Logistic regression on the presence of ``words`` (sorted hashes) and on earlier probabilities."""

    words: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def predict(self, row: np.ndarray, word: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Probability per row; ``row`` and ``word`` list each row's distinct words."""
        total = earlier @ self.earlier + self.bias
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
            total = total + np.bincount(row, np.where(self.words[at] == word, self.weights[at], 0.0), len(earlier))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_model(row: np.ndarray, word: np.ndarray, earlier: np.ndarray, label: np.ndarray, words: int = WORDS_PER_CATEGORY,
              steps: int = 20, penalty: float = 0.1) -> LinearModel:
    """Fit on the words whose share differs most between the two classes, by Newton's method."""
    names, at = np.unique(word, return_inverse=True)
    texts, positive = np.bincount(at, minlength=len(names)), np.bincount(at, label[row], len(names))
    share = label.mean()
    surprise = np.abs(positive - texts * share) / np.sqrt(np.maximum(texts * share * (1 - share), 1e-9))
    surprise = np.where(texts >= MIN_TEXTS, surprise, 0)
    chosen = np.sort(np.argsort(-surprise, kind="stable")[:words])
    chosen = chosen[surprise[chosen] >= MIN_SURPRISE]
    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    there = place[at] >= 0
    features = np.zeros((len(label), len(chosen) + earlier.shape[1] + 1))
    features[row[there], place[at][there]] = 1
    features[:, len(chosen):-1] = earlier
    features[:, -1] = 1
    ridge = np.append(np.full(features.shape[1] - 1, penalty), 1e-3)
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + np.diag(ridge)
        weights += np.linalg.solve(curve, features.T @ (label - chance) - ridge * weights)
    return LinearModel(names[chosen], weights[:len(chosen)], weights[len(chosen):-1], weights[-1])


def fit_chain(texts: pa.Array, labels: np.ndarray) -> tuple[list[LinearModel], np.ndarray]:
    """One model per label column, in order, and the probability from which each category holds."""
    row, word = text_words(texts)
    folds = np.arange(len(labels)) % FOLDS
    earlier, chain, limits = np.zeros((len(labels), 0)), [], []
    for label in labels.T.astype(float):
        if label.min() == label.max():  # nothing to tell apart: every text gets this value
            chain.append(LinearModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros(earlier.shape[1]), 30.0 if label[0] else -30.0))
            limits.append(0.5)
            earlier = np.column_stack([earlier, label])
            continue
        out_of_fold = np.zeros(len(label))
        for fold in range(FOLDS):
            inside, number = folds != fold, np.cumsum(folds != fold) - 1
            model = fit_model(number[row[inside[row]]], word[inside[row]], earlier[inside], label[inside])
            out_of_fold[~inside] = model.predict(row, word, earlier)[~inside]
        chain.append(fit_model(row, word, earlier, label))
        order = np.argsort(-out_of_fold)
        right = np.cumsum(label[order])
        balance = 2 * right / (np.arange(1, len(label) + 1) + label.sum())
        last = int(np.argmax(balance))  # half way between the last text to accept and the next one
        limits.append(out_of_fold[order][last:last + 2].mean())
        earlier = np.column_stack([earlier, out_of_fold])
    return chain, np.array(limits)


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the distinct words of each text, without the marks around them."""
    bare = pa.compute.replace_substring_regex(texts.cast(pa.large_string()), r"[.,;:!?\"'()]+", " ")
    rows, words = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for low, high in slices(bare):
        hashes, bounds = hash_words(bare[low:high])
        for k, (begin, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            own = distinct(hashes[begin:end])
            words.append(own)
            rows.append(np.full(len(own), low + k))
    return np.concatenate(rows), np.concatenate(words)


def add_probabilities(documents: DataFrame, labels: DataFrame, categories: list[str], doc_id: str = "doc_id",
                      text: str = "text", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Every row without its text, with ``p_<category>`` and ``is_<category>`` for each category.

    ``labels`` has the id and a 0/1 column per category; rows with nulls are left out. At most about
    ``training_rows`` labelled rows, chosen by a hash of their id, train the chain. Null texts have no
    words. A category with one value in all of them has that value everywhere; without labelled rows every
    probability is null. Columns named like a result are replaced.
    """
    usable = labels.dropna(subset=[doc_id, *categories]).groupBy(doc_id).agg(*(F.max(c).alias(c) for c in categories))
    part = min(1.0, training_rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64(F.col(doc_id), F.lit(SALT)), F.lit(2**20)) < part * 2**20)
    sample = documents.select(doc_id, text).join(F.broadcast(chosen), doc_id).select(
        F.coalesce(text, F.lit("")).alias("_text"), *categories).toPandas()
    made = [f"{kind}_{c}" for c in categories for kind in ("p", "is")]
    others = [c for c in documents.columns if c != text and c not in made]
    rows = documents.select(*others, F.col(text).cast("string").alias("_text"))
    known = sample[categories].to_numpy()
    if not len(known):
        return rows.drop("_text").withColumns({m: F.lit(None).cast("double" if m[0] == "p" else "boolean") for m in made})
    chain, limits = fit_chain(pa.array(sample["_text"], pa.large_string()), known)
    schema = with_fields(rows.drop("_text"), ", ".join(f"p_{c} double, is_{c} boolean" for c in categories))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(len(others))):
                one = batch.slice(low, high - low)
                row, word = text_words(one.column(len(others)).fill_null(""))
                earlier = np.zeros((high - low, 0))
                for model in chain:
                    earlier = np.column_stack([earlier, model.predict(row, word, earlier)])
                results = [pa.array(a) for p, limit in zip(earlier.T, limits) for a in (p, p >= limit)]
                yield pa.RecordBatch.from_arrays([*one.columns[:len(others)], *results], names=schema.names)

    return rows.mapInArrow(score, schema)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents judged toxic, after the category of junk texts, with both probabilities."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    judged = add_probabilities(read_table(spark, data_dir, "documents").select("doc_id", "text"), labels, ["junk", "toxic"])
    return judged.where("is_toxic").select("doc_id", "p_junk", "p_toxic")
