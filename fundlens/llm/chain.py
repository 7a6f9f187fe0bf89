"""Forward-backward and Viterbi for linear-chain conditional random fields."""

from __future__ import annotations

import numpy as np

#: Items handled one after the other; longer sequences are cut into pieces of this size.
_PIECE = 64


def _by_step(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lays sequences out so that all their first items lie together, then all second ones, and so on.

    Sequences are taken longest first (that order is returned first), so each
    step's items belong to the leading sequences. Also returns the place of
    every item, where each step begins and how many sequences reach it.
    """
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty(len(lengths), np.int64)
    rank[order] = np.arange(len(lengths))
    alive = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
    begins = np.concatenate([[0], np.cumsum(alive)])
    step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return order, begins[step] + np.repeat(rank, lengths), begins, alive


def _even(rows: np.ndarray) -> np.ndarray:
    """Scales rows to a sum of one, which keeps long products in range."""
    return rows / (rows.sum(axis=-1, keepdims=True) + 1e-30)


def posteriors(support: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over sequences laid end to end.

    Sequences are cut into short pieces. The product of a piece's steps is a
    small matrix, so messages first pass from piece to piece and then, for all
    pieces at once, from word to word; the result is that of one long pass.
    Returns each word's label probabilities and the expected number of moves
    between labels over all sequences.
    """
    labels = support.shape[1]
    if not len(support):
        return support.astype(np.float32), np.zeros((labels, labels))
    pieces = -(-lengths // _PIECE)
    last = np.cumsum(pieces) - 1
    size = np.full(pieces.sum(), _PIECE)
    size[last] = lengths - (pieces - 1) * _PIECE
    opens = np.zeros(len(size), bool)
    opens[last - pieces + 1] = True

    order, place, begins, alive = _by_step(size)
    local = np.empty(support.shape, np.float32)
    local[place] = np.exp(support - support.max(axis=1, keepdims=True))
    move = np.exp(moves - moves.max()).astype(np.float32)
    opens = opens[order]

    # From piece to piece: what enters each piece from before and from behind.
    entry, behind = np.ones((len(size), labels), np.float32), np.ones((len(size), labels), np.float32)
    if pieces.max() > 1:
        product = np.where(opens[:, None, None], np.eye(labels, dtype=np.float32), move) * local[: alive[0], None]
        for t in range(1, len(alive)):
            moved = (product[: alive[t]].reshape(-1, labels) @ move).reshape(-1, labels, labels) * local[begins[t] : begins[t + 1], None]
            product[: alive[t]] = moved / (moved.sum(axis=(1, 2), keepdims=True) + 1e-30)
        product[order] = product.copy()
        _, at, starts, reach = _by_step(pieces)
        by_step = np.empty(len(size), np.int64)
        by_step[at] = np.arange(len(size))
        for k in range(1, len(reach)):
            now, before = by_step[starts[k] : starts[k + 1]], by_step[starts[k - 1] : starts[k - 1] + reach[k]]
            entry[now] = _even(np.einsum("ni,nij->nj", entry[before], product[before]))
        for k in range(len(reach) - 1, 0, -1):
            now, before = by_step[starts[k] : starts[k + 1]], by_step[starts[k - 1] : starts[k - 1] + reach[k]]
            behind[before] = _even(np.einsum("nij,nj->ni", product[now], behind[now]))
        entry, behind = entry[order], behind[order]

    # From word to word, all pieces at once.
    forward = np.empty_like(local)
    state = forward[: alive[0]] = _even(np.where(opens[:, None], 1, entry @ move) * local[: alive[0]])
    for t in range(1, len(alive)):
        state = forward[begins[t] : begins[t + 1]] = _even((state[: alive[t]] @ move) * local[begins[t] : begins[t + 1]])
    expected = np.zeros((labels, labels))
    for t in range(len(alive) - 1, -1, -1):
        span = slice(begins[t], begins[t + 1])
        ahead = behind[: alive[t]] * local[span]
        forward[span] *= behind[: alive[t]]
        came, inner = (forward[begins[t - 1] : begins[t - 1] + alive[t]], slice(None)) if t else (entry[~opens], ~opens)
        back = ahead[inner] @ move.T
        expected += (came / ((came * back).sum(axis=1, keepdims=True) + 1e-30)).T @ ahead[inner] * move
        if t:
            behind[: alive[t]] = _even(back)
    return _even(forward)[place], expected


def best_labels(support: np.ndarray, moves: np.ndarray) -> list[int]:
    """The most probable label sequence (Viterbi) of one sequence."""
    if not len(support):
        return []
    best, came = support[0], []
    for row in support[1:]:
        ways = best[:, None] + moves
        came.append(ways.argmax(axis=0))
        best = ways.max(axis=0) + row
    labels = [int(best.argmax())]
    for step in reversed(came):
        labels.append(int(step[labels[-1]]))
    return labels[::-1]
