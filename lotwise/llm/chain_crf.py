"""A linear-chain conditional random field (CRF) with binary labels (0 and 1), vectorized across sequences."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_TOLERANCE = 1e-6


class Posterior(NamedTuple):
    """Per-position marginal probabilities of label 1, expected transition counts and the total log partition."""

    marginals: np.ndarray
    transitions: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class ChainCrf:
    """A CRF that scores `features @ weights` per position labelled 1, plus `transitions[prev, next]` per transition."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        penalty: float,
        iterations: int,
    ) -> "ChainCrf":
        """Maximise the conditional log-likelihood of the labels, minus the L2 term `penalty * ||params||^2 / 2`."""
        non_start_indices = np.setdiff1d(np.arange(len(labels)), offsets)
        transition_counts = np.bincount(
            2 * labels[non_start_indices - 1] + labels[non_start_indices], minlength=4
        )
        observed = np.concatenate((labels @ features, transition_counts))

        def build_model(params: np.ndarray) -> "ChainCrf":
            return cls(params[:-4], params[-4:].reshape(2, 2))

        def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            posterior = build_model(params).posterior(features, offsets)
            expected = np.concatenate(
                (posterior.marginals @ features, posterior.transitions.ravel())
            )
            loss = (
                posterior.log_partition
                - params @ observed
                + penalty * params @ params / 2
            )
            return loss, expected - observed + penalty * params

        return build_model(
            _minimize_lbfgs(
                compute_loss_and_gradient, np.zeros(len(observed)), iterations
            )
        )

    def posterior(self, features: np.ndarray, offsets: np.ndarray) -> Posterior:
        """Run forward-backward in log-odds space on all sequences in lockstep. Sequences must be non-empty."""
        emissions = features @ self.weights
        lengths = np.diff(offsets)
        forward = _propagate_log_odds(
            emissions, self.transitions, offsets[:-1], lengths, 1
        )
        backward = _propagate_log_odds(
            emissions, self.transitions.T, offsets[1:] - 1, lengths, -1
        )

        left = np.delete(forward, offsets[1:] - 1)
        right = np.delete(backward, offsets[:-1])
        pair_scores = np.array(
            [np.zeros(len(left)), right, left, left + right]
        ) + self.transitions.reshape(4, 1)
        exp_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        log_partition = (
            np.logaddexp(pair_scores[0], pair_scores[2]).sum()
            + np.logaddexp(0, forward[offsets[1:] - 1]).sum()
        )
        marginals = (1 + np.tanh((forward + backward - emissions) / 2)) / 2
        return Posterior(
            marginals,
            (exp_scores / exp_scores.sum(axis=0)).sum(axis=1).reshape(2, 2),
            log_partition,
        )


def _propagate_log_odds(
    emissions: np.ndarray,
    transitions: np.ndarray,
    positions: np.ndarray,
    lengths: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Return the log odds of label 1 at each position, given it and all positions preceding it in `direction`."""
    log_odds = emissions.copy()
    for step in range(1, lengths.max(initial=0)):
        positions = positions[lengths > step]
        lengths = lengths[lengths > step]
        messages = np.logaddexp(
            transitions[0], log_odds[positions, None] + transitions[1]
        )
        positions = positions + direction
        log_odds[positions] += messages[:, 1] - messages[:, 0]
    return log_odds


def _minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with backtracking line search."""
    loss, gradient = loss_fn(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(iterations):
        step = -_apply_inverse_hessian(gradient, history)
        if -step @ gradient <= _TOLERANCE * max(loss, 1):
            break
        while (trial := loss_fn(params + step))[
            0
        ] > loss + _SUFFICIENT_DECREASE * step @ gradient:
            step /= 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion over `history`."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ gradient / (step @ grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    gradient = gradient * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        gradient = (
            gradient + (alphas.pop() - grad_diff @ gradient / (step @ grad_diff)) * step
        )
    return gradient
