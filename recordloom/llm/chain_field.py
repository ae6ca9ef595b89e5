"""A linear-chain conditional random field (CRF) with the labels bad (0) and good (1).

The score of a labelling is the sum of the `emissions` of lines labelled good, plus the transition
weight `cohesion` for each pair of adjacent lines with the same label. Multiple sequences are
concatenated in one array and delimited by `offsets`.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

_SATURATED_LOG_ODDS = 40.0


def marginals(
    emissions: np.ndarray, cohesion: float, offsets: np.ndarray
) -> np.ndarray:
    """Compute the probability that each line is good using the forward-backward algorithm."""
    emissions = emissions.astype(float).clip(-_SATURATED_LOG_ODDS, _SATURATED_LOG_ODDS)
    forward, backward = _forward_backward_messages(emissions, cohesion, offsets)
    return _logistic(forward + backward - emissions)


def negative_log_likelihood(
    parameters: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the loss and gradient for labelled sequences. The last parameter is the cohesion."""
    emissions = (features @ parameters[:-1]).clip(
        -_SATURATED_LOG_ODDS, _SATURATED_LOG_ODDS
    )
    cohesion = parameters[-1]
    forward, backward = _forward_backward_messages(emissions, cohesion, offsets)
    successors = np.flatnonzero(_chain_positions(offsets))
    prev_forward = forward[successors - 1]

    # The partition function factorises along the chain over paths that end in a bad line.
    last = offsets[1:][np.diff(offsets) > 0] - 1
    log_partition = (
        np.logaddexp(prev_forward, cohesion).sum()
        + np.logaddexp(forward[last], 0).sum()
    )
    agreements = np.sum(labels[successors] == labels[successors - 1])
    same_label_score = np.logaddexp(prev_forward + backward[successors], 0)
    diff_label_score = np.logaddexp(prev_forward, backward[successors])
    gradient = np.append(
        (_logistic(forward + backward - emissions) - labels) @ features,
        _logistic(cohesion + same_label_score - diff_label_score).sum() - agreements,
    )
    return log_partition - emissions @ labels - cohesion * agreements, gradient


def fit_chains(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    l2_penalty: float = 1.0,
) -> tuple[np.ndarray, float]:
    """Fit the weights and cohesion by maximising conditional likelihood with an L2 penalty."""

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = negative_log_likelihood(parameters, features, labels, offsets)
        return (
            value + l2_penalty * parameters @ parameters / 2,
            gradient + l2_penalty * parameters,
        )

    solution = _minimise_lbfgs(loss, np.zeros(features.shape[1] + 1))
    return solution[:-1], float(solution[-1])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _chain_positions(offsets: np.ndarray) -> np.ndarray:
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def _forward_backward_messages(
    emissions: np.ndarray, cohesion: float, offsets: np.ndarray
) -> tuple:
    """Return each line's log-odds given its prefix and given its suffix, both inclusive."""
    reversed_offsets = offsets[-1] - offsets[::-1]
    return (
        _forward(emissions, cohesion, offsets),
        _forward(emissions[::-1], cohesion, reversed_offsets)[::-1],
    )


def _forward(emissions: np.ndarray, cohesion: float, offsets: np.ndarray) -> np.ndarray:
    """Run the forward pass as a prefix scan of transfer matrices, in O(log n) vectorised steps."""
    positions = _chain_positions(offsets)
    same_label_weight = np.where(
        positions > 0,
        np.exp(np.clip(cohesion, -_SATURATED_LOG_ODDS, _SATURATED_LOG_ODDS)),
        1,
    )
    odds = np.exp(emissions)
    products = np.array(
        [[same_label_weight, odds], [np.ones_like(odds), same_label_weight * odds]]
    )
    stride = 1
    active_lines = np.flatnonzero(positions)
    while len(active_lines):
        left = products.take(active_lines - stride, 2)
        right = products.take(active_lines, 2)
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, active_lines] = combined / combined.sum((0, 1))
        stride *= 2
        active_lines = active_lines[positions[active_lines] >= stride]
    return np.log(products[0, 1] / products[0, 0])


def _minimise_lbfgs(
    loss: Callable, point: np.ndarray, max_iter: int = 100
) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with a backtracking line search."""
    value, gradient = loss(point)
    history = deque(maxlen=20)
    for _ in range(max_iter):
        step = _search_direction(gradient, history)
        while (trial := loss(point + step))[0] > value + 1e-4 * gradient @ step + 1e-9:
            step /= 2
        if value - trial[0] <= 1e-5 * value:
            break
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        point, (value, gradient) = point + step, trial
    return point


def _search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / (1 + np.linalg.norm(gradient))
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
