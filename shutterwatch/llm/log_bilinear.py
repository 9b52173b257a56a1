"""A log-bilinear model over a small vocabulary of symbols (Mnih and Hinton, 2007; Mnih and Teh, 2012).

The context embeddings are linearly projected to a predicted vector. Its dot product with a symbol's
target embedding, plus that symbol's bias, is the symbol's logit (unnormalised log-probability).
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd

from shutterwatch.llm.arrays import logistic

_BATCH_SIZE = 1024
_NOISE_SAMPLES = 32
_LEARNING_RATE = 0.1


class LogBilinear(NamedTuple):
    """Model parameters. ``contexts`` has an extra padding row for positions before the start of a text."""

    contexts: np.ndarray
    mapping: np.ndarray
    targets: np.ndarray
    biases: np.ndarray

    @classmethod
    def initial(
        cls, shares: np.ndarray, context_size: int, embedding_dim: int, seed: int
    ) -> LogBilinear:
        """Initialise a model that approximates the unigram distribution ``shares`` for any context."""
        rng = np.random.default_rng(seed)
        shapes = [
            (len(shares) + 1, embedding_dim),
            (context_size * embedding_dim, embedding_dim),
            (len(shares), embedding_dim),
        ]
        params = [*(rng.normal(0, 0.1, shape) for shape in shapes), np.log(shares)]
        return cls(*(param.astype(np.float32) for param in params))

    @property
    def context_size(self) -> int:
        """The number of preceding symbols the model conditions on."""
        return len(self.mapping) // self.mapping.shape[1]

    def flat(self) -> np.ndarray:
        """Flatten all parameters into one vector."""
        return np.concatenate([param.ravel() for param in self])

    def with_values(self, values: np.ndarray) -> LogBilinear:
        """Return a model of the same shape with parameters copied from a :meth:`flat` vector."""
        chunks = np.split(
            values.astype(np.float32), np.cumsum([param.size for param in self])[:-1]
        )
        return LogBilinear(
            *(chunk.reshape(param.shape) for chunk, param in zip(chunks, self))
        )

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each symbol given its context, normalised over the vocabulary.

        A logit is the sum of a term for the first context symbol and a term for the rest. The normalisers for all
        combinations are therefore a product of two exponentiated matrices, which avoids a softmax per token.
        """
        nearest, rest = contexts[:, 0], contexts[:, 1:]
        group_ids = np.zeros(len(symbols), np.int64)
        for column in rest.T:
            group_ids, _ = pd.factorize(group_ids * len(self.contexts) + column)
        representative_rows = np.empty(group_ids.max(initial=-1) + 1, np.int64)
        representative_rows[group_ids] = np.arange(len(group_ids))
        order = np.argsort(group_ids // _BATCH_SIZE, kind="stable")
        batches = np.split(order, np.cumsum(np.bincount(group_ids // _BATCH_SIZE)))

        nearest_weights, rest_weights = np.split(self.mapping, [self.mapping.shape[1]])
        nearest_logits = _subtract_row_max(
            self.contexts @ nearest_weights @ self.targets.T
        )
        log_probs = np.empty(len(symbols))
        exp_nearest_logits = np.exp(nearest_logits).T
        for start, rows in zip(
            range(0, len(representative_rows), _BATCH_SIZE), batches
        ):
            predicted = (
                self._embed(rest[representative_rows[start : start + _BATCH_SIZE]])
                @ rest_weights
            )
            rest_logits = _subtract_row_max(predicted @ self.targets.T + self.biases)
            log_normalizers = np.log(np.exp(rest_logits) @ exp_nearest_logits)
            group = group_ids[rows] - start
            prev_symbol = nearest[rows]
            symbol = symbols[rows]
            log_probs[rows] = (
                rest_logits[group, symbol]
                + nearest_logits[prev_symbol, symbol]
                - log_normalizers[group, prev_symbol]
            )
        return log_probs

    def noise_contrast_gradient(
        self,
        contexts: np.ndarray,
        symbols: np.ndarray,
        noise: np.ndarray,
        noise_probs: np.ndarray,
    ) -> LogBilinear:
        """Compute the gradient of the noise-contrastive estimation loss, with ``noise`` samples shared by the batch."""
        offsets = self.biases - np.log(
            len(noise) * noise_probs, dtype=self.biases.dtype
        )
        embedded = self._embed(contexts)
        target_ids = np.concatenate([symbols, noise])
        predicted = embedded @ self.mapping
        targets = self.targets.take(target_ids, axis=0)
        true_targets = targets[: len(symbols)]
        noise_targets = targets[len(symbols) :]
        true_errors = (
            logistic(np.einsum("ij,ij->i", predicted, true_targets) + offsets[symbols])
            - 1
        )
        # One row for each noise symbol, since NumPy is faster on few long rows than on many short ones.
        noise_errors = noise_targets @ predicted.T
        noise_errors += offsets[noise, None]
        logistic(noise_errors, out=noise_errors)
        weights = true_errors.repeat(predicted.shape[1]).reshape(predicted.shape)
        predicted_grads = weights * true_targets + noise_errors.T @ noise_targets
        target_grads = np.concatenate([weights * predicted, noise_errors @ predicted])
        return LogBilinear(
            _scatter_add_rows(
                contexts.ravel(),
                predicted_grads @ self.mapping.T.copy(),
                self.contexts.shape,
            ),
            embedded.T @ predicted_grads,
            _scatter_add_rows(target_ids, target_grads, self.targets.shape),
            np.bincount(
                target_ids,
                np.concatenate([true_errors, noise_errors.sum(axis=1)]),
                len(self.biases),
            ),
        )

    def _embed(self, contexts: np.ndarray) -> np.ndarray:
        return self.contexts.take(contexts, axis=0).reshape(len(contexts), -1)


class Trainer:
    """Trains a copy of a model with noise-contrastive estimation and mini-batch AdaGrad."""

    def __init__(self, model: LogBilinear, noise_probs: np.ndarray):
        self.model = model.with_values(model.flat())
        self.n_examples = 0
        self._noise_shares = noise_probs
        self._squares = [np.ones_like(param) for param in model]

    def learn(
        self, contexts: np.ndarray, symbols: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train for one epoch over the shuffled examples."""
        order = rng.permutation(len(symbols))
        batch_starts = range(0, len(symbols), _BATCH_SIZE)
        noise_samples = rng.choice(
            len(self._noise_shares),
            (len(batch_starts), _NOISE_SAMPLES),
            p=self._noise_shares,
        )
        contexts = contexts.take(order, axis=0)
        symbols = symbols[order]
        for start, noise in zip(batch_starts, noise_samples):
            batch = slice(start, start + _BATCH_SIZE)
            grads = self.model.noise_contrast_gradient(
                contexts[batch], symbols[batch], noise, self._noise_shares
            )
            for param, grad, squared_grad_sum in zip(self.model, grads, self._squares):
                squared_grad_sum += grad**2
                param -= _LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
        self.n_examples += len(symbols)


def _subtract_row_max(logits: np.ndarray) -> np.ndarray:
    """Subtract each row's maximum in double precision to avoid overflow and underflow when exponentiating."""
    return logits.astype(np.float64) - logits.max(axis=1, keepdims=True)


def _scatter_add_rows(
    row_indices: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Scatter-add consecutive row-sized chunks of ``values`` into a zero matrix of ``shape`` at ``row_indices``."""
    result = np.zeros(shape, values.dtype)
    # Scatter-add cost scales with the number of updates, and a complex view adds two adjacent values per update.
    view_dtype = values.dtype if shape[1] % 2 else np.result_type(values, 1j)
    result_view = result.view(view_dtype)
    np.add.at(
        result_view.ravel(),
        _flat_indices(*result_view.shape).take(row_indices, axis=0).ravel(),
        values.ravel().view(view_dtype),
    )
    return result


@cache
def _flat_indices(n_rows: int, n_columns: int) -> np.ndarray:
    return np.arange(n_rows * n_columns).reshape(n_rows, n_columns)
