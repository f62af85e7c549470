"""Multinomial logistic regression over sparse rows, and hashed character n-grams.

The learner is follow-the-regularised-leader with an elastic net: each weight
keeps the sum of its adjusted gradients and of their squares, and is zero
until that sum exceeds the L1 penalty.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

WIDTH = 1 << 15
_STEPS = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def ngram_counts(text: str, longest: int = 3) -> np.ndarray:
    """Counts of the text's hashed character n-grams, one to ``longest`` characters long."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    total = np.zeros(WIDTH, dtype=np.int64)
    run = np.full(len(chars), 97, dtype=np.uint32)
    for n in range(min(longest, len(chars))):
        run = (run[: len(chars) - n] ^ chars[n:]) * _STEPS[n % 3]
        run ^= run >> np.uint32(15)
        total += np.bincount(run & np.uint32(WIDTH - 1), minlength=WIDTH)
    return total


def letters_only(text: str) -> str:
    """Lower-cased text with every run of other characters as one space."""
    return _NOT_LETTERS.sub(" ", text.lower())


@dataclass(frozen=True)
class Softmax:
    """Weights of one class per column, the intercepts, and the temperature that calibrates the chances."""

    classes: tuple
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def chances(self, places: np.ndarray, values: np.ndarray) -> np.ndarray:
        z = (values @ self.weights[places] + self.bias) / self.temperature
        e = np.exp(z - z.max())
        return e / e.sum()


Row = tuple[np.ndarray, np.ndarray]


def fit(
    rows: Sequence[Row], labels: Sequence, width: int, rate: float = 0.5, l1: float = 0.02, l2: float = 1.0, passes: int = 5
) -> Softmax:
    """Train on ``(places, values)`` rows; every fifth row of each class is kept apart to fit the temperature."""
    classes = tuple(sorted(set(labels)))
    target = np.array([classes.index(y) for y in labels])
    z, n = np.zeros((width, len(classes))), np.zeros((width, len(classes)))
    zb, nb = np.zeros(len(classes)), np.zeros(len(classes))

    def weight(z: np.ndarray, n: np.ndarray, l1: float) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))

    apart = np.zeros(len(rows), dtype=bool)
    if len(rows) >= 50:
        for c in range(len(classes)):
            apart[np.flatnonzero(target == c)[4::5]] = True
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(np.flatnonzero(~apart)):
            places, values = rows[i]
            w, b = weight(z[places], n[places], l1), weight(zb, nb, 0.0)
            s = values @ w + b
            p = np.exp(s - s.max())
            p /= p.sum()
            p[target[i]] -= 1
            g = np.multiply.outer(values, p)
            z[places] += g - (np.sqrt(n[places] + g * g) - np.sqrt(n[places])) / rate * w
            n[places] += g * g
            zb += p - (np.sqrt(nb + p * p) - np.sqrt(nb)) / rate * b
            nb += p * p
    model = Softmax(classes, weight(z, n, l1).astype(np.float32), weight(zb, nb, 0.0))
    if not apart.any():
        return model
    scores = np.array([rows[i][1] @ model.weights[rows[i][0]] + model.bias for i in np.flatnonzero(apart)])
    heats = np.geomspace(0.05, 20, 121)

    def loss(heat: float) -> float:
        s = scores / heat
        top = s.max(axis=1, keepdims=True)
        return float(np.mean(np.log(np.exp(s - top).sum(axis=1)) + top[:, 0] - s[np.arange(len(s)), target[apart]]))

    return Softmax(model.classes, model.weights, model.bias, float(min(heats, key=loss)))
