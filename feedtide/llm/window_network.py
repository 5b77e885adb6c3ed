"""A small neural network that predicts a masked symbol from its left and right context.

The context window's embeddings feed one hidden layer. The output is a hierarchical softmax (Morin
and Bengio, 2005) over the mixed-radix digits of the symbol id, so it is exactly normalised at a
fraction of the cost of a flat softmax. Outputs are scaled by corpus frequencies, so an untrained
network is equivalent to the unigram model.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from feedtide.llm.batches import sizes_to_offsets

WINDOW_RADIUS = 2
BRANCHING_FACTORS = (64, 16, 16)
NUM_SYMBOLS = math.prod(BRANCHING_FACTORS)

_EMBEDDING_DIM = 8
_HIDDEN_DIM = 16
_BOUNDARY_SYMBOL = NUM_SYMBOLS
_CONTEXT_OFFSETS = np.array([*range(-WINDOW_RADIUS, 0), *range(1, WINDOW_RADIUS + 1)])
_PARAMETER_SHAPES = (
    (NUM_SYMBOLS + 1, _EMBEDDING_DIM),
    (len(_CONTEXT_OFFSETS) * _EMBEDDING_DIM, _HIDDEN_DIM),
    (_HIDDEN_DIM,),
    (_HIDDEN_DIM, sum(BRANCHING_FACTORS)),
)

_BATCH_SIZE = 1024
_LAYER_LEARNING_RATE = 0.75
_EMBEDDING_LEARNING_RATE = 0.2

# Caps the effective examples per embedding per batch, so frequent symbols do not diverge.
_MAX_EXAMPLES = 4

# Clip output weights so that exponentiating a logit cannot overflow float32.
_MAX_OUTPUT_WEIGHT = 2.0


@dataclass(frozen=True)
class WindowNetwork:
    """Model state: corpus ``frequencies`` per symbol and a flat array of ``parameters``."""

    frequencies: np.ndarray
    parameters: np.ndarray

    @classmethod
    def untrained(cls, frequencies: np.ndarray, seed: int) -> "WindowNetwork":
        rng = np.random.default_rng(seed)
        parameters = np.zeros(sum(map(math.prod, _PARAMETER_SHAPES)), np.float32)
        embeddings, hidden_weights, _, _ = _layers(parameters)
        # Initialise symbols in a branch similarly, so rare ones benefit from their neighbours.
        branch_ids = np.arange(NUM_SYMBOLS + 1) * BRANCHING_FACTORS[0] // NUM_SYMBOLS
        embeddings[:] = rng.normal(0, 0.7, (BRANCHING_FACTORS[0] + 1, _EMBEDDING_DIM))[
            branch_ids
        ]
        embeddings += rng.normal(0, 0.3, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, len(hidden_weights) ** -0.5, hidden_weights.shape
        )
        return cls(frequencies, parameters)

    def log_probabilities(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the log probability of each symbol given its context window.

        ``symbols`` holds the concatenated texts and ``sizes`` their lengths.
        """
        forward = _ForwardPass(self, symbols, sizes)
        log_probs = np.empty(len(symbols))
        for start in range(0, len(symbols), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            *_, scores, level_sums, target_indices = forward.run(batch)
            log_probs[batch] = (
                np.log(scores.take(target_indices)) - np.log(level_sums)
            ) @ np.ones(len(BRANCHING_FACTORS))
        return log_probs

    def trained_on(
        self, symbols: np.ndarray, sizes: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """Return a copy trained for one shuffled epoch of SGD, masking each symbol once."""
        trained = replace(self, parameters=self.parameters.copy())
        embeddings, hidden_weights, bias, output_weights = _layers(trained.parameters)
        forward = _ForwardPass(trained, symbols, sizes)
        order = np.random.default_rng(seed).permutation(len(symbols))
        learning_rates = _EMBEDDING_LEARNING_RATE / (
            1 + forward.uses_per_batch() / _MAX_EXAMPLES
        )
        for start in range(0, len(order), _BATCH_SIZE):
            window, inputs, hidden, output_grads, level_sums, target_indices = (
                forward.run(order[start:][:_BATCH_SIZE])
            )
            output_grads *= (1 / level_sums) @ forward.levels.T
            output_grads.ravel()[target_indices] -= 1
            hidden_grads = (output_grads @ output_weights.T) * (1 - hidden * hidden)
            updates = (hidden_grads @ hidden_weights.T).ravel() * learning_rates.take(
                window
            ).repeat(_EMBEDDING_DIM)
            output_weights -= (
                _LAYER_LEARNING_RATE / _BATCH_SIZE * (hidden.T @ output_grads)
            )
            output_weights.clip(
                -_MAX_OUTPUT_WEIGHT, _MAX_OUTPUT_WEIGHT, out=output_weights
            )
            hidden_weights -= (
                _LAYER_LEARNING_RATE / _BATCH_SIZE * (inputs.T @ hidden_grads)
            )
            bias -= _LAYER_LEARNING_RATE / _BATCH_SIZE * hidden_grads.sum(axis=0)
            flat_indices = window.reshape(-1, 1) * _EMBEDDING_DIM + np.arange(
                _EMBEDDING_DIM
            )
            np.subtract.at(embeddings.ravel(), flat_indices.ravel(), updates)
        return trained


def _layers(parameters: np.ndarray) -> list[np.ndarray]:
    """Return views of the embeddings, hidden weights, hidden bias and output weights."""
    parts = np.split(
        parameters, sizes_to_offsets(list(map(math.prod, _PARAMETER_SHAPES)))[1:-1]
    )
    return [part.reshape(shape) for part, shape in zip(parts, _PARAMETER_SHAPES)]


class _ForwardPass:
    """Forward pass over concatenated texts, padded so that no context window spans two texts."""

    def __init__(
        self, network: WindowNetwork, symbols: np.ndarray, sizes: np.ndarray
    ) -> None:
        self._layers = _layers(network.parameters)
        self._places = np.arange(len(symbols)) + WINDOW_RADIUS * np.arange(
            1, len(sizes) + 1
        ).repeat(sizes)
        self._stream = np.full(
            len(symbols) + WINDOW_RADIUS * (len(sizes) + 1), _BOUNDARY_SYMBOL
        )
        self._stream[self._places] = symbols

        # The outputs of all softmax levels are concatenated.
        self.levels = np.eye(len(BRANCHING_FACTORS), dtype=np.float32).repeat(
            BRANCHING_FACTORS, axis=0
        )
        digits = np.stack(
            np.unravel_index(np.arange(NUM_SYMBOLS), BRANCHING_FACTORS), axis=1
        )
        self._outputs = digits + sizes_to_offsets(BRANCHING_FACTORS)[:-1]
        level_priors = []
        num_leaf_parents = NUM_SYMBOLS // BRANCHING_FACTORS[-1]
        for level, num_branches in enumerate(BRANCHING_FACTORS):
            num_nodes = math.prod(BRANCHING_FACTORS[:level])
            masses = network.frequencies.reshape(num_nodes, num_branches, -1).sum(
                axis=2
            )
            level_priors.append(
                (masses / masses.sum(axis=1, keepdims=True)).repeat(
                    num_leaf_parents // num_nodes, 0
                )
            )
        self._priors = np.hstack(level_priors).astype(np.float32)

    def uses_per_batch(self) -> np.ndarray:
        """Estimate how often each symbol, including the boundary, occurs in a batch's windows."""
        frequencies = np.bincount(self._stream) / len(self._stream)
        return (frequencies * _BATCH_SIZE * len(_CONTEXT_OFFSETS)).astype(np.float32)

    def run(self, batch: slice | np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass on a batch.

        Returns the context windows, input embeddings, hidden activations, unnormalised scores,
        score sums per level, and flat indices of the target scores.
        """
        embeddings, hidden_weights, bias, output_weights = self._layers
        positions = self._places[batch]
        window = self._stream.take(positions[:, None] + _CONTEXT_OFFSETS)
        targets = self._stream[positions]
        inputs = embeddings.take(window, axis=0).reshape(len(positions), -1)
        hidden = np.tanh(inputs @ hidden_weights + bias)
        scores = hidden @ output_weights
        np.exp(scores, out=scores)
        scores *= self._priors.take(targets // BRANCHING_FACTORS[-1], axis=0)
        row_starts = np.arange(0, scores.size, sum(BRANCHING_FACTORS))
        target_indices = self._outputs.take(targets, axis=0) + row_starts[:, None]
        return window, inputs, hidden, scores, scores @ self.levels, target_indices
