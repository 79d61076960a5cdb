"""A causal self-attention model over subword ids, in numpy.

Every id has an embedding. One attention layer over the ids before a token gives the
weights of ``STATES`` hidden states, and each state has its own distribution over all
ids; the next id's probability is the weighted sum. Scoring an id so costs the same
whatever the vocabulary's size. Weights learn by gradients, the states' distributions
by expected counts. Both can be learned on parts of a corpus at a time and then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WINDOW, STRIDE = 128, 96
STATES, HEAD = 32, 8
WINDOWS_PER_STEP = 16
STEPS_PER_TABLE = 32
RATE = 0.1
SHARED_COUNT = 20.0  # as if every state had seen this many ids of the corpus at large
FADE = 0.02  # attention falls by this much per token of distance
_DISTANCE = np.arange(WINDOW)[:, None] - np.arange(WINDOW)
_MASK = np.where(_DISTANCE < 0, -1e9, -FADE * _DISTANCE).astype(np.float32)
_SCALE = np.float32(HEAD ** -0.5)


def _sum_rows(names: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct names and the sum of the rows of each."""
    names, which = np.unique(names, return_inverse=True)
    cells = which[:, None] * STATES + np.arange(STATES)
    return names, np.bincount(cells.ravel(), rows.ravel(), len(names) * STATES).reshape(-1, STATES).astype(np.float32)


class AttentionModel:
    """Rows of ``weights``: an embedding per id and one for the beginning of a text, then the layer's own.

    ``counts`` holds how often each id is expected to have come from each state, ``slopes`` the squared gradients so
    far, which set the step sizes, and ``uses`` how many tokens each row of ``weights`` has learned from.
    """

    def __init__(self, frequency: np.ndarray, seed: int = 5) -> None:
        random = np.random.default_rng(seed)
        self.size = len(frequency)
        self.share = ((frequency + 0.1) / (frequency + 0.1).sum()).astype(np.float32)
        self.weights = random.normal(0, 0.3, (self.size + 2 + 4 * HEAD, STATES)).astype(np.float32)
        self.counts = (self.share[:, None] * random.gamma(1, 1, (self.size, STATES)) * 1000).astype(np.float32)
        self.slopes, self.uses = np.zeros_like(self.weights), np.zeros(len(self.weights))

    def chances(self) -> np.ndarray:
        """Chance of each id in every state."""
        return (self.counts + SHARED_COUNT * self.share[:, None]) / (self.counts.sum(0) + np.float32(SHARED_COUNT))

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Weights of the states at every place of some windows, and what training needs."""
        x = self.weights[inputs]
        layer = self.weights[self.size + 1:]
        q, k, v = np.split((x.reshape(-1, STATES) @ layer[:3 * HEAD].T).reshape(*inputs.shape, 3 * HEAD), 3, -1)
        look = (q * _SCALE) @ k.transpose(0, 2, 1)
        look += _MASK
        if np.sqrt((q * q).sum(-1).max() * (k * k).sum(-1).max()) * _SCALE > 60:  # else no exponential overflows
            look -= look.max(-1, keepdims=True)
        np.exp(look, out=look)
        # the column of ones gives each row's sum, by which the values are divided instead of all weights
        seen = look @ np.concatenate([v, np.ones_like(v[..., :1])], -1)
        total = seen[..., -1:]
        seen = seen[..., :-1] / total
        states = (seen.reshape(-1, HEAD) @ layer[3 * HEAD:-1]).reshape(x.shape)
        states += x
        states += layer[-1]
        if max(states.max(), -states.min()) > 60:
            states -= states.max(-1, keepdims=True)
        np.exp(states, out=states)
        states /= states.sum(-1, keepdims=True)
        return states, x, q, k, v, look, total, seen

    def _batches(self, texts: list[np.ndarray], stride: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Windows of texts: text of each, ids before, ids to predict and which of them count (each once)."""
        lengths = np.array([len(t) for t in texts])
        first = np.cumsum(lengths) - lengths
        target = np.concatenate(texts)
        inputs = np.append(0, target[:-1])
        inputs[first] = self.size
        windows = 1 + np.maximum(0, -(-(lengths - WINDOW) // stride))
        text = np.repeat(np.arange(len(texts)), windows)
        begin = (np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)) * stride
        for low in range(0, len(text), WINDOWS_PER_STEP):
            own, start = text[low:low + WINDOWS_PER_STEP], begin[low:low + WINDOWS_PER_STEP, None]
            place = start + np.arange(WINDOW)
            counted = (place < lengths[own, None]) & ((start == 0) | (np.arange(WINDOW) >= WINDOW - stride))
            place = np.minimum(place, lengths[own, None] - 1) + first[own, None]
            yield own, inputs[place], target[place], counted

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 probability of each text, given as non-empty arrays of ids.

        Windows of ``WINDOW`` tokens overlap; each token is scored once, with what lies before it in its window.
        """
        total, chances = np.zeros(len(texts)), self.chances()
        for own, inputs, target, counted in self._batches(texts, STRIDE):
            chance = (self._forward(inputs)[0] * chances[target]).sum(-1)
            total += np.bincount(own, (np.log10(chance) * counted).sum(-1), len(texts))
        return total

    def learn(self, texts: list[np.ndarray]) -> None:
        """One pass over texts, given as non-empty arrays of ids."""
        layer = self.weights[self.size + 1:]
        for step, (_, inputs, target, counted) in enumerate(self._batches(texts, WINDOW)):
            if step % STEPS_PER_TABLE == 0:
                chances = self.chances()
            states, x, q, k, v, look, total, seen = self._forward(inputs)
            joint = states * chances[target]
            joint /= joint.sum(-1, keepdims=True)
            error = (states - joint) * counted[..., None]
            flat = error.reshape(-1, STATES)
            back = (flat @ layer[3 * HEAD:-1].T).reshape(seen.shape) / total
            to_look = np.concatenate([back, -(back * seen).sum(-1, keepdims=True)], -1) @ np.concatenate(
                [v, np.ones_like(v[..., :1])], -1).transpose(0, 2, 1)
            to_look *= look
            inner = np.concatenate([to_look @ k * _SCALE, to_look.transpose(0, 2, 1) @ q * _SCALE,
                                    look.transpose(0, 2, 1) @ back], -1).reshape(-1, 3 * HEAD)
            ids, sums = _sum_rows(inputs.ravel(), flat + inner @ layer[:3 * HEAD])
            self._step(ids, sums, RATE)
            self._step(np.arange(self.size + 1, len(self.weights)), np.concatenate(
                [inner.T @ x.reshape(-1, STATES), seen.reshape(-1, HEAD).T @ flat, flat.sum(0, keepdims=True)]), RATE / 4)
            self.uses[:self.size + 1] += np.bincount(inputs[counted], minlength=self.size + 1)
            self.uses[self.size + 1:] += counted.sum()
            ids, sums = _sum_rows(target[counted], joint[counted])
            self.counts[ids] += sums

    def _step(self, rows: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        self.slopes[rows] += gradient ** 2
        self.weights[rows] -= np.float32(rate) * gradient / np.sqrt(self.slopes[rows] + np.float32(1e-6))
