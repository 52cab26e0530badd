"""Message passing along many short chains at once, for conditional random fields."""

from __future__ import annotations

import numpy as np


def forward_backward(
    evidence: np.ndarray, chains: np.ndarray, step: np.ndarray, before: np.ndarray | None = None, after: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Scaled forward and backward messages, one position of every chain at a time.

    ``evidence`` has a row of label factors for each item, ``chains`` the number of items of each chain, ``step`` the
    factor of each pair of neighbouring labels. ``before`` and ``after`` are messages from outside to the first and
    the last item of each chain.
    """
    order = np.argsort(-chains, kind="stable")
    lengths, starts = chains[order], (np.cumsum(chains) - chains)[order]
    forward, backward = np.empty_like(evidence), np.empty_like(evidence)
    longest = int(lengths[0]) if len(lengths) else 0
    active = [int(n) for n in np.searchsorted(-lengths, -np.arange(longest), side="left")]
    for t in range(longest):
        at = starts[: active[t]] + t
        state = evidence[at] * (forward[at - 1] @ step if t else 1 if before is None else before[order[: active[0]]])
        forward[at] = state / state.sum(1, keepdims=True)
    backward[starts + lengths - 1] = 1 if after is None else after[order]
    for t in range(longest - 2, -1, -1):
        at = starts[: active[t + 1]] + t
        state = (backward[at + 1] * evidence[at + 1]) @ step.T
        backward[at] = state / state.sum(1, keepdims=True)
    return forward, backward


def end_to_end(evidence: np.ndarray, chains: np.ndarray, step: np.ndarray) -> np.ndarray:
    """For each chain, the scaled weight of each label of its first item together with each label of its last."""
    starts = np.cumsum(chains) - chains
    weights = np.eye(len(step)) * evidence[starts][:, None, :]
    for t in range(1, int(chains.max(initial=0))):
        on = np.flatnonzero(chains > t)
        state = (weights[on] @ step) * evidence[starts[on] + t][:, None, :]
        weights[on] = state / state.max((1, 2), keepdims=True)
    return weights


def messages_between(evidence: np.ndarray, chains: np.ndarray, step: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Messages to the first and the last item of each chain, from the chain that it ``follows`` and from the next one."""
    before, after = np.ones((2, len(chains), len(step)), evidence.dtype)
    later = np.flatnonzero(follows)
    linked = np.union1d(later, later - 1)
    items = np.repeat(np.isin(np.arange(len(chains)), linked), chains)
    weights = dict(zip(linked.tolist(), end_to_end(evidence[items], chains[linked], step), strict=True))
    for k in later.tolist():
        state = before[k - 1] @ weights[k - 1] @ step
        before[k] = state / state.sum()
    for k in later[::-1].tolist():
        state = step @ (weights[k] @ after[k])
        after[k - 1] = state / state.sum()
    return before, after


def marginals(evidence: np.ndarray, chains: np.ndarray, step: np.ndarray, follows: np.ndarray | None = None) -> np.ndarray:
    """Probability of each label for each item.

    A long chain can be given in parts, which are computed side by side; ``follows`` marks parts that continue the one
    before. The result is that of the whole chain.
    """
    outside = () if follows is None or not follows.any() else messages_between(evidence, chains, step, follows)
    forward, backward = forward_backward(evidence, chains, step, *outside)
    both = forward * backward
    return both / both.sum(1, keepdims=True)


def surprise(evidence: np.ndarray, chains: np.ndarray, step: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Observed minus expected labels of each item, and of each pair of neighbours in sum: the likelihood's gradient."""
    forward, backward = forward_backward(evidence, chains, step)
    both = forward * backward
    off = np.eye(len(step), dtype=np.float32)[own] - both / both.sum(1, keepdims=True)
    second = np.ones(len(own), bool)
    second[np.cumsum(chains) - chains] = False
    second = np.flatnonzero(second)
    pairs = forward[second - 1][:, :, None] * step * (evidence * backward)[second][:, None, :]
    steps = -(pairs / pairs.sum((1, 2), keepdims=True)).sum(0)
    np.add.at(steps, (own[second - 1], own[second]), 1)
    return off, steps
