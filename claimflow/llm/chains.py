"""Forward and backward recursions of linear chains over many texts at once.

Texts are cut into segments of equal length. Each segment is first reduced to one matrix, the
segments of a text are then linked, and only then are single positions filled in; so the number
of steps does not grow with the number of tokens, and a very long text is no slower than many
short ones. Results are exact; all values are scaled on the way.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SEGMENT = 64


class Chain(NamedTuple):
    log_weight: np.ndarray  # per text: natural logarithm of the total weight of all state paths
    states: np.ndarray | None  # per token: probability of each state given the whole text
    moves: np.ndarray | None  # expected number of moves between states, summed over all texts


def run_chains(emit: np.ndarray, starts: np.ndarray, move: np.ndarray, begin: np.ndarray, posteriors: bool = False) -> Chain:
    """``emit``: weight of each token in each state; ``starts``: where texts begin, plus the end.

    ``begin``: weights of the state before the first token; ``move``: weights from state to state.
    """
    k = len(begin)
    texts = len(starts) - 1
    counts = -(-np.diff(starts) // SEGMENT)
    text = np.repeat(np.arange(texts), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = starts[text] + place * SEGMENT
    length = np.minimum(SEGMENT, starts[text + 1] - first)
    order = np.argsort(-length, kind="stable")
    active = np.searchsorted(-length[order], -np.arange(SEGMENT), side="left")
    tokens = [first[order[:n]] + t for t, n in enumerate(active)]

    whole = np.tile(np.eye(k), (len(text), 1, 1))
    scale = np.zeros(len(text))
    for t, n in enumerate(active):
        if n:
            part = (whole[:n].reshape(-1, k) @ move).reshape(n, k, k) * emit[tokens[t]][:, None, :]
            top = part.max(axis=(1, 2))
            scale[:n] += np.log(top)
            whole[:n] = part / top[:, None, None]
    back = np.empty(len(order), int)
    back[order] = np.arange(len(order))

    log_weight = np.zeros(texts)
    state = np.tile(begin / begin.sum(), (texts, 1))
    levels = [np.flatnonzero(place == level) for level in range(int(counts.max(initial=0)))]
    enter = np.zeros((len(text), k))
    for segments in levels:
        own = back[segments]
        enter[own] = state[text[segments]]
        out = np.einsum("nk,nkl->nl", enter[own], whole[own])
        total = out.sum(1)
        log_weight[text[segments]] += np.log(total) + scale[own]
        state[text[segments]] = out / total[:, None]
    if not posteriors:
        return Chain(log_weight, None, None)

    leave = np.zeros((len(text), k))
    state = np.ones((texts, k))
    for segments in reversed(levels):
        own = back[segments]
        leave[own] = state[text[segments]]
        out = np.einsum("nkl,nl->nk", whole[own], leave[own])
        state[text[segments]] = out / out.sum(1, keepdims=True)
    forward = [enter]
    for t, n in enumerate(active):
        out = (forward[-1][:n] @ move) * emit[tokens[t]]
        forward.append(out / np.maximum(out.sum(1, keepdims=True), 1e-300))
    states, moves = np.zeros_like(emit), np.zeros((k, k))
    for t in range(SEGMENT - 1, -1, -1):
        n = active[t]
        if n:
            both = forward[t + 1] * leave[:n]
            states[tokens[t]] = both / both.sum(1, keepdims=True)
            ahead = emit[tokens[t]] * leave[:n]
            before = forward[t][:n]
            weight = ((before @ move) * ahead).sum(1, keepdims=True)
            moves += (before / weight).T @ ahead
            out = ahead @ move.T
            leave[:n] = out / out.sum(1, keepdims=True)
    return Chain(log_weight, states, moves * move)
