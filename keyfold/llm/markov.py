"""Hidden Markov chains over symbols: expected counts, maximum likelihood and exact scores."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Chain(NamedTuple):
    """Probabilities of the first state, of the next state and of each state's symbols."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


class Steps(NamedTuple):
    """Sequences side by side, longest first: step ``t`` has rows ``at[t]`` to ``at[t + 1]``."""

    order: np.ndarray
    symbols: np.ndarray
    position: np.ndarray
    at: np.ndarray


def steps(symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Steps:
    """Lay out ``symbols[start:start + length]`` of non-empty sequences by step."""
    order = np.argsort(-lengths, kind="stable")
    running = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    at = np.r_[0, np.cumsum(running)]
    rank = np.arange(at[-1]) - np.repeat(at[:-1], running)
    position = starts[order][rank] + np.repeat(np.arange(len(running)), running)
    return Steps(order, symbols[position], position, at)


def forward(chain: Chain, laid: Steps, first: np.ndarray | None = None, factors: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scaled state probabilities and scales of every row, and the log likelihood of every sequence (as given).

    ``factors`` has for every row what its symbol's probability in each state is multiplied by.
    """
    seen = np.ascontiguousarray(chain.emit.T)[laid.symbols]
    if factors is not None:
        seen *= factors
    scales = np.empty(len(seen))
    logs = np.zeros(len(laid.order))
    state = chain.start if first is None else first
    for a, b in zip(laid.at, laid.at[1:]):
        now = seen[a:b]
        now *= state if a == 0 else state[: b - a] @ chain.move
        scale = now.sum(1)
        now /= scale[:, None]
        scales[a:b] = scale
        logs[: b - a] += np.log(scale)
        state = now
    out = np.empty_like(logs)
    out[laid.order] = logs
    return seen, scales, out


def posterior(chain: Chain, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, segment: int = 256) -> tuple[Steps, np.ndarray, np.ndarray, float]:
    """The sequences by step, the probability of each state in every row, the counts of each state left and of first states, and the log likelihood.

    Long sequences are cut into segments, which begin in the chain's long-run mix
    of states, so that all of them advance together.
    """
    states = len(chain.start)
    pieces = -(-lengths // segment)
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begins = np.repeat(starts, pieces) + number * segment
    sizes = np.minimum(segment, np.repeat(starts + lengths, pieces) - begins)
    laid = steps(symbols, begins, sizes)
    longrun = np.linalg.matrix_power(chain.move, 64)[0]
    first = np.where((number == 0)[laid.order, None], chain.start, longrun)
    probability, scales, logs = forward(chain, laid, first)

    seen = np.ascontiguousarray(chain.emit.T)
    moves = np.zeros((states, states))
    later = None
    for t in range(len(laid.at) - 2, -1, -1):
        a, b = laid.at[t], laid.at[t + 1]
        now = probability[a:b]
        if later is not None:
            n = len(later)
            moves += now[:n].T @ later
            back = np.ones((b - a, states))
            back[:n] = later @ chain.move.T
        else:
            back = np.ones((b - a, states))
        later = seen[laid.symbols[a:b]] * back / scales[a:b, None]
        now *= back
    return laid, probability, np.vstack([moves * chain.move, probability[: laid.at[1]][(number == 0)[laid.order]].sum(0)]), float(logs.sum())


def summed(keys: np.ndarray, probability: np.ndarray, n: int) -> np.ndarray:
    """The probabilities of all rows with each of the keys 0 to ``n - 1``."""
    return np.stack([np.bincount(keys, p, n) for p in probability.T], 1)


def expected(chain: Chain, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Baum-Welch counts: a row for each symbol, then one for each state left, then one of first states."""
    laid, probability, changes, _ = posterior(chain, symbols, starts, lengths)
    return np.vstack([summed(laid.symbols, probability, chain.emit.shape[1]), changes])


def estimated(counts: np.ndarray, share: np.ndarray) -> Chain:
    """The chain that the counts of :func:`expected` speak for; ``share`` of each symbol smooths them."""
    states = counts.shape[1]
    emit = counts[: -states - 1].T + 10 * share
    move = counts[-states - 1 : -1] + 0.1
    start = counts[-1] + 0.1
    return Chain(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))


def drawn(share: np.ndarray, states: int, seed: int) -> Chain:
    """A random chain to start from: lasting states whose symbols vary around ``share``."""
    emit = share * np.random.default_rng(seed).gamma(1.0, 1.0, (states, len(share)))
    move = np.full((states, states), 0.05 / states) + 0.95 * np.eye(states)
    return Chain(np.full(states, 1 / states), move, emit / emit.sum(1, keepdims=True))
