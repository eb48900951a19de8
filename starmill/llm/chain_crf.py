"""A linear-chain conditional random field with two states, 0 and 1, over concatenated sequences.

See Lafferty et al., "Conditional Random Fields" (2001). Forward and backward messages are prefix products of 2x2
matrices, computed with a parallel scan so that one very long sequence costs no more than many short ones.
"""

from dataclasses import dataclass

import numpy as np

from starmill.llm.fitting import minimise, sigmoid

TRAINING_STEPS = 80


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF with feature `weights` for state 1 and log potentials for the `transitions`.

    In every method, `features` has one row per position, and `is_start` marks the first position of each sequence.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        is_start: np.ndarray,
        labels: np.ndarray,
        penalty: float,
    ) -> "ChainCrf":
        """Maximise the conditional log-likelihood of `labels`, with L2 regularisation of strength `penalty`."""
        transition_counts = np.bincount(
            (2 * np.roll(labels, 1) + labels)[~is_start], minlength=4
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = cls._of(params)
            logits = features @ model.weights
            pair_probs, log_partition = model._pair_marginals(logits, is_start)
            path_score = (
                transition_counts @ params[:4]
                - np.logaddexp(0, np.where(labels == 1, -logits, logits)).sum()
            )
            transition_grad = (
                pair_probs[~is_start].sum(axis=0).ravel() - transition_counts
            )
            weight_grad = (
                pair_probs[:, 0, 1] + pair_probs[:, 1, 1] - labels
            ) @ features
            loss = log_partition - path_score + penalty * (params @ params) / 2
            return (
                loss,
                np.concatenate([transition_grad, weight_grad]) + penalty * params,
            )

        return cls._of(
            minimise(objective, np.zeros(4 + features.shape[1]), TRAINING_STEPS)
        )

    def marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the marginal probability of state 1 at each position, given its whole sequence."""
        pair_probs, _ = self._pair_marginals(features @ self.weights, is_start)
        return np.minimum(pair_probs[:, 0, 1] + pair_probs[:, 1, 1], 1.0)

    @classmethod
    def _of(cls, params: np.ndarray) -> "ChainCrf":
        return cls(params[4:], params[:4].reshape(2, 2))

    def _pair_marginals(
        self, logits: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the (previous state, current state) marginals at each position, and the log partition function."""
        emissions = np.stack([sigmoid(-logits), sigmoid(logits)], axis=1)
        factors = (
            np.where(is_start[:, None, None], 1.0, np.exp(self.transitions))
            * emissions[:, None, :]
        )
        forward = _forward_messages(factors)[:, :, None] * factors
        backward = _forward_messages(factors[::-1].transpose(0, 2, 1))[::-1]
        return (
            _normalise(forward * backward[:, None, :]),
            np.log(_matrix_sums(forward)).sum(),
        )


def _forward_messages(factors: np.ndarray) -> np.ndarray:
    """Return the incoming state distribution at each position, given all preceding factors."""
    products = _prefix_products(_normalise(factors))
    return np.concatenate([[[0.5, 0.5]], products[:, 0] + products[:, 1]])[:-1]


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    if len(matrices) < 2:
        return matrices
    products = matrices.copy()
    products[1::2] = _prefix_products(
        _normalised_product(matrices[:-1:2], matrices[1::2])
    )
    products[2::2] = _normalised_product(products[1:-1:2], matrices[2::2])
    return products


def _normalised_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _normalise(
        left[:, :, :1] * right[:, :1, :] + left[:, :, 1:] * right[:, 1:, :]
    )


def _matrix_sums(matrices: np.ndarray) -> np.ndarray:
    return matrices[:, 0, 0] + matrices[:, 0, 1] + matrices[:, 1, 0] + matrices[:, 1, 1]


def _normalise(matrices: np.ndarray) -> np.ndarray:
    return matrices / _matrix_sums(matrices)[:, None, None]
