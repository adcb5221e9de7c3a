"""Logistic regression on sparse features, trained with follow-the-regularised-leader updates."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Settings:
    """FTRL-proximal settings: learning rate ``alpha / (beta + sqrt(n))`` and elastic-net penalties."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 4


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, size: int, settings: Settings) -> np.ndarray:
    """Weights (size, classes) of one-against-rest units under a shared softmax.

    ``rows`` are (feature indexes without repeats, values); ``labels`` are class numbers. With two
    classes this is ordinary logistic regression, the weights being the difference of the columns.
    """
    z, n = np.zeros((size, classes)), np.zeros((size, classes))
    order = np.random.default_rng(5)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        own = z[at]
        shrunk = np.sign(own) * settings.l1 - own
        return np.where(np.abs(own) <= settings.l1, 0.0, shrunk / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2))

    for _ in range(settings.epochs):
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            if not len(at):
                continue
            w = weights(at)
            error = softmax(values @ w)
            error[labels[i]] -= 1
            gradient = values[:, None] * error
            squares = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squares) - np.sqrt(n[at])) / settings.alpha * w
            n[at] += squares
    return weights(slice(None))


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores that makes held-out ``labels`` likeliest."""
    if not len(labels):
        return 1.0
    choices = np.geomspace(0.05, 20, 121)
    own = np.arange(len(labels))
    loss = [-np.log(softmax(scores / t)[own, labels] + 1e-300).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])
