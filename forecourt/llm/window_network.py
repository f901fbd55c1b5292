"""A small neural network that predicts a masked token's class from its left and right context."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class NetworkConfig:
    """Dimensions: ``radius`` context symbols per side, embeddings of size ``width`` and one hidden layer."""

    symbols: int
    classes: int
    radius: int = 2
    width: int = 16
    hidden: int = 32

    def layers(self) -> list[tuple[int, int]]:
        input_dim = 2 * self.radius * self.width
        return [
            (self.symbols, self.width),
            (self.hidden, input_dim),
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
        ]

    def split(self, flat: np.ndarray) -> list[np.ndarray]:
        """Split a flat vector into views: embeddings, hidden weights and biases, output weights and biases."""
        ends = np.cumsum([math.prod(layer) for layer in self.layers()])
        return list(map(np.reshape, np.split(flat, ends[:-1]), self.layers()))


@dataclass(frozen=True)
class WindowNetwork:
    shape: NetworkConfig
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, config: NetworkConfig, class_priors: np.ndarray, seed: int
    ) -> WindowNetwork:
        """Initialise a network that predicts the class priors regardless of context."""
        rng = np.random.default_rng(seed)
        parameters = np.zeros(sum(map(math.prod, config.layers())), np.float32)
        embeddings, weights, _, _, biases = config.split(parameters)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        weights[:] = rng.normal(0, weights.shape[1] ** -0.5, weights.shape)
        biases[:, 0] = np.log(class_priors)
        return cls(config, parameters)

    def log_probabilities(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log-probability of each target class given its row of context symbols."""
        _, _, logits = self._forward(windows)
        target_logits = logits[targets, np.arange(len(targets))]
        return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

    def gradient(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood, in the same layout as ``parameters``."""
        embeddings, hidden_weights, _, output_weights, _ = self.shape.split(
            self.parameters
        )
        inputs, hidden, logits = self._forward(windows)
        logit_grads = np.exp(logits, out=logits)
        logit_grads *= 1 / (logit_grads.sum(axis=0) * len(targets))
        logit_grads[targets, np.arange(len(targets))] -= 1 / len(targets)
        hidden_grads = output_weights.T @ logit_grads * (1 - hidden * hidden)
        embedding_idx = windows.reshape(-1, 1) * self.shape.width + np.arange(
            self.shape.width
        )
        layer_grads = [
            np.bincount(
                embedding_idx.ravel(),
                (hidden_grads.T @ hidden_weights).ravel(),
                embeddings.size,
            ),
            hidden_grads @ inputs,
            hidden_grads.sum(axis=1),
            logit_grads @ hidden.T,
            logit_grads.sum(axis=1),
        ]
        return np.concatenate(layer_grads, axis=None, dtype=self.parameters.dtype)

    def _forward(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass and return the inputs, hidden activations and logits.

        Inputs have one row per example. The others have one column per example, for faster sums over classes.
        """
        embeddings, hidden_weights, hidden_biases, output_weights, biases = (
            self.shape.split(self.parameters)
        )
        inputs = embeddings.take(windows, axis=0).reshape(len(windows), -1)
        hidden = np.tanh(hidden_weights @ inputs.T + hidden_biases)
        logits = output_weights @ hidden
        logits += biases
        logits -= logits.max(axis=0)
        return inputs, hidden, logits


class Trainer:
    """Trains a copy of a network with AdaGrad, whose step size decays without a learning rate schedule."""

    def __init__(self, network: WindowNetwork, learning_rate: float):
        self.network = WindowNetwork(network.shape, network.parameters.copy())
        self.examples = 0
        self._rate = learning_rate
        self._squares = np.full_like(network.parameters, 1e-5)

    def step(self, windows: np.ndarray, targets: np.ndarray) -> None:
        gradient = self.network.gradient(windows, targets)
        self._squares += gradient * gradient
        gradient *= self._rate / np.sqrt(self._squares)
        self.network.parameters[:] -= gradient
        self.examples += len(targets)
