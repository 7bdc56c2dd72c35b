"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

A binary tag sequence `y` has weight `exp(sum(y[t] * score[t]) + coupling * sum(y[t] * y[t + 1]))`.
With two tags, any transition matrix reduces to the single `coupling` parameter.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

# Probabilities saturate at machine precision beyond this score, and larger scores could overflow.
_MAX_SCORE = 100.0
_PRECISION = 1e-13
_MAX_STEP = 2.0


class Marginals(NamedTuple):
    """Per-token probability of tag 1, the expected number of 1-1 transitions, and log Z."""

    tagged: np.ndarray
    neighbours: float
    log_partition: float


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, coupling: float
) -> Marginals:
    """Compute the marginals of concatenated sequences delimited by `offsets`."""
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    # Entry t is the transition potential from token t - 1 to t. A value of 1 makes them independent.
    transitions = np.full(len(scores) + 1, np.exp(coupling))
    transitions[offsets] = 1.0
    forward = _pass_messages(odds, transitions[:-1])
    backward = _pass_messages(odds[::-1], transitions[:0:-1])[::-1]
    posterior_odds = forward * backward / odds
    joint = transitions[1:-1] * forward[:-1] * backward[1:]
    pair_probs = np.zeros(len(transitions))
    pair_probs[1:-1] = joint / (1 + forward[:-1] + backward[1:] + joint)
    pair_probs[offsets] = 0.0
    log_partition = (
        np.log1p(forward).sum() + (scores[scores > _MAX_SCORE] - _MAX_SCORE).sum()
    )
    return Marginals(
        posterior_odds / (1 + posterior_odds), pair_probs.sum(), log_partition
    )


def minimize(objective: Objective, x0: np.ndarray, max_iter: int = 60) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS. `objective` returns its value and gradient."""
    x, history = x0, deque(maxlen=20)
    value, gradient = objective(x)
    for _ in range(max_iter):
        direction = _lbfgs_direction(gradient, history)
        slope = gradient @ direction
        if -slope <= 1e-4 * max(abs(value), 1.0):
            break
        for step_size in min(
            1.0, _MAX_STEP / np.abs(direction).max()
        ) * 0.5 ** np.arange(30):
            new_value, new_gradient = objective(x + step_size * direction)
            if new_value <= value + 1e-4 * step_size * slope:
                break
        if direction @ (new_gradient - gradient) > 0:
            history.append((step_size * direction, new_gradient - gradient))
        x = x + step_size * direction
        value = new_value
        gradient = new_gradient
    return x


def _pass_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute the odds of tag 1 at each token, conditioned on the tokens up to and including it.

    A per-token loop would be slow, so this uses vectorized fixed-point iteration: apply the
    recurrence to all tokens, then reapply it wherever the previous message changed, until
    convergence.
    """

    def compute_messages(previous: np.ndarray, idx: np.ndarray | slice) -> np.ndarray:
        return odds[idx] * ((1 + transitions[idx] * previous) / (1 + previous))

    messages = odds.copy()
    messages[1:] = compute_messages(odds[:-1], slice(1, None))
    changed = np.flatnonzero(np.abs(messages - odds) > _PRECISION * odds)
    while len(stale := changed[changed < len(odds) - 1] + 1):
        updated = compute_messages(messages[stale - 1], stale)
        changed = stale[np.abs(updated - messages[stale]) > _PRECISION * updated]
        messages[stale] = updated
    return messages


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction
