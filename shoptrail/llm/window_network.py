"""A small neural network that predicts a masked word's class from its context window."""

from dataclasses import dataclass
from math import prod

import numpy as np

# Input id that pads the positions before a text's first word and after its last.
PADDING_ID = 0

_TRAINING_BATCH_SIZE = 512
_SCORING_BATCH_SIZE = 2048


@dataclass(frozen=True)
class NetworkShape:
    """Layer sizes. Concatenated embeddings of ``window`` words per side feed one hidden layer."""

    window: int = 2
    inputs: int = 2048
    embedding: int = 8
    hidden: int = 32
    classes: int = 64

    def layers(self) -> list[tuple[int, ...]]:
        """Return parameter shapes: embeddings, hidden weights and bias, output weights and bias."""
        hidden = [(self.hidden, 2 * self.window * self.embedding), (self.hidden, 1)]
        output = [(self.classes, self.hidden), (self.classes, 1)]
        return [(self.inputs, self.embedding), *hidden, *output]

    def contexts(self, input_ids: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Return one row of context input ids per word. ``text`` holds each word's text index."""
        positions = np.arange(len(input_ids)) + self.window * (text + 1)
        padded = np.full(
            positions.max(initial=0) + self.window + 1, PADDING_ID, np.int32
        )
        padded[positions] = input_ids
        offsets = (offset for offset in range(-self.window, self.window + 1) if offset)
        return np.column_stack([padded[positions + offset] for offset in offsets])


class WindowNetwork:
    """A network whose parameters are views of one flat ``weights`` vector, for model averaging.

    Activations have one column per word, which keeps sums over classes contiguous in memory.
    """

    def __init__(self, shape: NetworkShape, weights: np.ndarray):
        self.shape = shape
        self.weights = weights.astype(np.float32)

    @classmethod
    def untrained(
        cls, shape: NetworkShape, class_counts: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """Initialize a network that predicts the class priors regardless of context."""
        network = cls(shape, np.zeros(sum(map(prod, shape.layers()))))
        embeddings, hidden_weights, _, _, class_bias = network._layers(network.weights)
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.5, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, hidden_weights.shape[1] ** -0.5, hidden_weights.shape
        )
        class_bias[:, 0] = np.log((class_counts + 1e-3) / (class_counts.sum() + 1))
        return network

    def log_probabilities(self, contexts: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the log-probability of each word's class given its context."""
        layers = self._layers(self.weights)
        result = np.empty(len(labels))
        for start in range(0, len(labels), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            *_, logits = _forward(layers, contexts[batch])
            target_logits = logits[labels[batch], np.arange(logits.shape[1])]
            result[batch] = target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return result

    def gradient(self, contexts: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood with respect to the weights."""
        embeddings, hidden_weights, _, class_weights, _ = layers = self._layers(
            self.weights
        )
        embedded, hidden, logits = _forward(layers, contexts)
        logit_grad = np.exp(logits, out=logits)
        logit_grad *= 1 / (len(labels) * logit_grad.sum(axis=0))
        logit_grad[labels, np.arange(len(labels))] -= 1 / len(labels)
        hidden_grad = (class_weights.T @ logit_grad) * (1 - hidden * hidden)
        embedding_grad = np.zeros(embeddings.size, np.float32)
        embedding_dim = self.shape.embedding
        input_ids = np.ascontiguousarray(contexts.T, np.intp)
        flat_indices = (
            embedding_dim * input_ids[:, None, :] + np.arange(embedding_dim)[:, None]
        )
        np.add.at(
            embedding_grad,
            flat_indices.ravel(),
            (hidden_weights.T @ hidden_grad).ravel(),
        )
        grads = [
            embedding_grad,
            *(hidden_grad @ embedded, hidden_grad.sum(axis=1)),
            *(logit_grad @ hidden.T, logit_grad.sum(axis=1)),
        ]
        return np.concatenate([grad.ravel() for grad in grads], dtype=np.float32)

    def _layers(self, vector: np.ndarray) -> list[np.ndarray]:
        layers, start = [], 0
        for layer_shape in self.shape.layers():
            layers.append(
                vector[start : (start := start + prod(layer_shape))].reshape(
                    layer_shape
                )
            )
        return layers


class Trainer:
    """Trains a copy of a network with mini-batch Adagrad."""

    def __init__(self, network: WindowNetwork, learning_rate: float, seed: int):
        self.network = WindowNetwork(network.shape, network.weights)
        self.n_words = 0
        self._learning_rate = learning_rate
        self._random = np.random.default_rng(seed)
        self._squares = np.full_like(network.weights, 1e-5)

    def learn(self, contexts: np.ndarray, labels: np.ndarray) -> None:
        """Train for one pass over the given examples in shuffled order."""
        shuffled_indices = self._random.permutation(len(labels))
        for start in range(0, len(shuffled_indices), _TRAINING_BATCH_SIZE):
            batch = shuffled_indices[start : start + _TRAINING_BATCH_SIZE]
            gradient = self.network.gradient(
                contexts.take(batch, axis=0), labels[batch]
            )
            self._squares += gradient * gradient
            self.network.weights -= (
                self._learning_rate * gradient / np.sqrt(self._squares)
            )
        self.n_words += len(labels)


def _forward(layers: list[np.ndarray], contexts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return concatenated embeddings, hidden activations and logits minus their per-word max."""
    embeddings, hidden_weights, hidden_bias, class_weights, class_bias = layers
    embedded = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
    hidden = np.tanh(hidden_weights @ embedded.T + hidden_bias)
    logits = class_weights @ hidden
    logits += class_bias
    logits -= logits.max(axis=0)
    return embedded, hidden, logits
