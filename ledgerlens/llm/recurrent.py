"""A two-way gated recurrent network with attention pooling, in numpy.

Sequences are rows of word numbers with -1 after their end. The network reads
the words' vectors in both directions, weighs the states by attention and gives
the log-odds of class 1.
"""

from __future__ import annotations

from typing import Protocol

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def added_up(values: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows of ``values`` that share a place."""
    return np.stack([np.bincount(places, weights=column, minlength=size) for column in values.T], axis=1)


class WordInputs(Protocol):
    """Vectors of numbered words that learn from their slopes."""

    def vectors(self, words: np.ndarray) -> np.ndarray: ...

    def learn(self, words: np.ndarray, slopes: np.ndarray) -> None: ...


class AttentiveReader:
    def __init__(self, inputs: int, hidden: int = 8, seed: int = 11):
        random = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return random.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

        self.hidden = hidden
        self.weights = {
            **{f"{way}.{name}": value for way in ("on", "back") for name, value in (("input", start(inputs, 3 * hidden)), ("bias", np.zeros(3 * hidden, np.float32)), ("state", start(hidden, 3 * hidden)))},
            "attention": np.zeros(2 * hidden, np.float32), "output": start(2 * hidden), "shift": np.zeros(1, np.float32),
        }

    def _read(self, way: str, vectors: np.ndarray, words: np.ndarray, keep: list | None) -> np.ndarray:
        """States after each word (time, sequence, hidden). ``keep`` collects what the way back needs."""
        size, state_weights = self.hidden, self.weights[f"{way}.state"]
        projected = vectors @ self.weights[f"{way}.input"] + self.weights[f"{way}.bias"]
        states = np.zeros((words.shape[1], len(words), size), dtype=np.float32)
        state = np.zeros((len(words), size), dtype=np.float32)
        steps = range(words.shape[1]) if way == "on" else range(words.shape[1] - 1, -1, -1)
        for t in steps:
            x, h = projected[words[:, t]], state @ state_weights
            gates = sigmoid(x[:, : 2 * size] + h[:, : 2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            new = np.tanh(x[:, 2 * size :] + reset * h[:, 2 * size :])
            there = (words[:, t] >= 0)[:, None]
            if keep is not None:
                keep.append((t, state, update, reset, new, h[:, 2 * size :], there))
            state = np.where(there, new + update * (state - new), state)
            states[t] = state
        return states

    def _pool(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weight = states @ self.weights["attention"]
        weight[words.T < 0] = -1e9
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        return weight, np.einsum("tb,tbh->bh", weight, states)

    def log_odds(self, vectors: np.ndarray, words: np.ndarray) -> np.ndarray:
        states = np.concatenate([self._read(way, vectors, words, None) for way in ("on", "back")], axis=2)
        return self._pool(states, words)[1] @ self.weights["output"] + self.weights["shift"]

    def slopes(self, vectors: np.ndarray, words: np.ndarray, labels: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Slope of the mean log loss along every weight, and along the vector read at each place (time, sequence, input)."""
        kept: dict[str, list] = {"on": [], "back": []}
        states = np.concatenate([self._read(way, vectors, words, kept[way]) for way in kept], axis=2)
        weight, pooled = self._pool(states, words)
        error = (sigmoid(pooled @ self.weights["output"] + self.weights["shift"]) - labels).astype(np.float32) / len(labels)
        to_pooled = error[:, None] * self.weights["output"]
        to_weight = np.einsum("bh,tbh->tb", to_pooled, states)
        to_score = weight * (to_weight - (weight * to_weight).sum(axis=0))
        out = {"output": error @ pooled, "shift": error.sum(keepdims=True), "attention": np.einsum("tb,tbh->h", to_score, states)}
        to_states = weight[:, :, None] * to_pooled + to_score[:, :, None] * self.weights["attention"]
        size = self.hidden
        to_vectors = np.zeros((words.shape[1], len(words), vectors.shape[1]), dtype=np.float32)
        for way, part in (("on", to_states[:, :, :size]), ("back", to_states[:, :, size:])):
            recurrent = self.weights[f"{way}.state"]
            to_input, to_state, to_bias = np.zeros_like(self.weights[f"{way}.input"]), np.zeros_like(recurrent), np.zeros(3 * size, np.float32)
            carried = np.zeros((len(words), size), dtype=np.float32)
            for t, before, update, reset, new, inner, there in reversed(kept[way]):
                carried = carried + part[t]
                to_new = carried * (1 - update) * (1 - new**2) * there
                to_update = carried * (before - new) * update * (1 - update) * there
                to_reset = to_new * inner * reset * (1 - reset)
                gates = np.concatenate([to_update, to_reset, to_new], axis=1)
                to_input += vectors[words[:, t]].T @ gates
                to_bias += gates.sum(axis=0)
                to_vectors[t] += gates @ self.weights[f"{way}.input"].T
                gates[:, 2 * size :] *= reset
                to_state += before.T @ gates
                carried = np.where(there, carried * update + gates @ recurrent.T, carried)
            out |= {f"{way}.input": to_input, f"{way}.state": to_state, f"{way}.bias": to_bias}
        return out, to_vectors

    def train(self, inputs: WordInputs, words: np.ndarray, labels: np.ndarray, epochs: int = 3, rate: float = 0.01) -> None:
        """Stochastic gradient descent of the weights and of the words' vectors.

        Each weight has a step size of its own from its slopes so far.
        """
        batch = min(max(len(labels) // 100, 16), 128)
        random, turn = np.random.default_rng(5), 0
        mean = {name: np.zeros_like(value) for name, value in self.weights.items()}
        square = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for _ in range(epochs):
            for chosen in np.array_split(random.permutation(len(labels)), max(1, len(labels) // batch)):
                turn += 1
                there, which = np.unique(np.append(words[chosen], -1), return_inverse=True)
                read = which[:-1].reshape(words[chosen].shape) - 1
                slopes, to_vectors = self.slopes(inputs.vectors(there[1:]), read, labels[chosen])
                for name, slope in slopes.items():
                    mean[name] += 0.1 * (slope - mean[name])
                    square[name] += 0.01 * (slope**2 - square[name])
                    step = mean[name] / (1 - 0.9**turn) / (np.sqrt(square[name] / (1 - 0.99**turn)) + 1e-8)
                    self.weights[name] -= rate * step
                inside = read.T >= 0
                inputs.learn(there[1:], added_up(to_vectors[inside], read.T[inside], len(there) - 1))
