"""A log-bilinear language model in which words fall into groups, trained by noise-contrastive estimation.

Each earlier symbol's vector, chosen by its distance, adds up to a prediction. Its product with
the vector of a group gives the group's score, and that with a symbol's vector the symbol's
score within its group. So the work for each probability grows with the square root of the vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PLACE_BITS = 24  # of a 64-bit number that holds a row's index and its place in a batch


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def _log_sums(scores: np.ndarray) -> np.ndarray:
    """The logarithm of each row's sum of exponentials; overwrites the scores."""
    np.clip(scores, -80, 80, out=scores)  # as far as 32-bit exponentials go
    np.exp(scores, out=scores)
    return np.log(scores @ np.ones(scores.shape[1], scores.dtype))


@dataclass
class LogBilinear:
    """One row of `vectors` for each symbol at each distance, each symbol as the next one, and each group.

    The last number of a row is the bias. `squares` adds up the squared slopes of each row,
    `starts` has the first symbol of each group and the number of symbols, and `share` how
    often each symbol is expected.
    """

    vectors: np.ndarray
    squares: np.ndarray
    starts: np.ndarray
    share: np.ndarray

    def __post_init__(self):
        self.symbols, self.groups = len(self.share), len(self.starts) - 1
        self.span = (len(self.vectors) - self.groups) // self.symbols - 1
        self.group_of = np.repeat(np.arange(self.groups), np.diff(self.starts))
        self._target = self.span * self.symbols
        self._group = self._target + self.symbols
        self._up_to = np.append(0, np.cumsum(self.share))
        self._group_share = np.add.reduceat(self.share, self.starts[:-1])
        self._within = np.log(self.share / self._group_share[self.group_of]).astype(np.float32)

    def predictions(self, contexts: np.ndarray) -> np.ndarray:
        """The predicted vector for each row of earlier symbols, the nearest first."""
        found = sum(self.vectors.take(contexts[:, i] + i * self.symbols, axis=0) for i in range(self.span))
        found[:, -1] = 1
        return found

    def log_probabilities(self, contexts: np.ndarray, nexts: np.ndarray, rows: int = 512) -> np.ndarray:
        """Natural logarithms of the next symbols' probabilities, which add up to 1 over all symbols.

        So many rows are scored at once that their scores stay in the processor's cache.
        """
        order = np.argsort(self.group_of[nexts], kind="stable")
        contexts, nexts = contexts[order], nexts[order]
        logs = np.empty(len(nexts), np.float32)
        groups, target = self.vectors[self._group :], self.vectors[self._target : self._group]
        for start in range(0, len(nexts), rows):
            part = slice(start, start + rows)
            predicted, own = self.predictions(contexts[part]), self.group_of[nexts[part]]
            scores = predicted @ groups.T
            logs[part] = scores[np.arange(len(own)), own]
            logs[part] -= _log_sums(scores)
        bounds = np.searchsorted(self.group_of[nexts], np.arange(self.groups + 1))
        for group in np.flatnonzero((np.diff(bounds) > 0) & (np.diff(self.starts) > 1)):
            first, last = self.starts[group], self.starts[group + 1]
            step = max(1, rows * 256 // int(last - first))
            for start in range(bounds[group], bounds[group + 1], step):
                part = slice(start, min(start + step, bounds[group + 1]))
                scores = self.predictions(contexts[part]) @ target[first:last].T
                logs[part] += scores[np.arange(len(scores)), nexts[part] - first]
                logs[part] -= _log_sums(scores)
        found = np.empty_like(logs)
        found[order] = logs
        return found

    def learn(
        self,
        contexts: np.ndarray,
        nexts: np.ndarray,
        random: np.random.Generator,
        noise: int = 64,
        noise_within: int = 2,
        batch: int = 2048,
        rate: float = 0.2,
    ) -> None:
        """Learn to tell each next symbol's group from `noise` others, and the symbol from others of its group.

        Noise is drawn by frequency; that of groups is shared within a batch.
        """
        expected = np.log(noise * self._group_share).astype(np.float32)
        up_to = np.cumsum(self._group_share)
        distances = np.arange(self.span) * self.symbols
        order = random.permutation(len(nexts))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            before, right = contexts[rows], nexts[rows]
            predicted, group = self.predictions(before), self.group_of[right]
            wrong = np.minimum(np.searchsorted(up_to, random.random(noise) * up_to[-1]), self.groups - 1)
            own_vectors, wrong_vectors = self.vectors.take(self._group + group, axis=0), self.vectors[self._group + wrong]
            own = _sigmoid(np.einsum("ij,ij->i", predicted, own_vectors) - expected[group]) - 1
            others = _sigmoid(predicted @ wrong_vectors.T - expected[wrong])
            back = own[:, None] * own_vectors + others @ wrong_vectors

            place = self._up_to[self.starts[group]] + random.random((noise_within, len(rows))) * self._group_share[group]
            drawn = np.searchsorted(self._up_to, place, side="right") - 1
            drawn = np.vstack([right, np.clip(drawn, self.starts[group], self.starts[group + 1] - 1)])
            vectors = self.vectors.take(self._target + drawn, axis=0)
            slopes = _sigmoid(np.einsum("ij,kij->ki", predicted, vectors) - self._within[drawn] - np.float32(np.log(noise_within)))
            slopes[0] -= 1
            back += np.einsum("ki,kij->ij", slopes, vectors)
            back[:, -1] = 0
            each = np.arange(len(rows))
            self._step(
                np.concatenate([self._group + group, self._group + wrong, self._target + drawn.ravel(), (before + distances).T.ravel()]),
                np.vstack([predicted, back, others.T @ predicted]),
                np.concatenate([each, np.arange(noise) + 2 * len(rows), np.tile(each, len(drawn)), np.tile(each + len(rows), self.span)]),
                np.concatenate([own, np.ones(noise, np.float32), slopes.ravel(), np.ones(before.size, np.float32)]),
                rate,
            )

    def _step(self, index: np.ndarray, slopes: np.ndarray, source: np.ndarray, factor: np.ndarray, rate: float) -> None:
        """Move the vectors at `index` against the sum of their slopes, each a row `source` of `slopes` times its factor."""
        order = np.sort(index << PLACE_BITS | np.arange(len(index)))  # much faster than sorting places by index
        index, order = order >> PLACE_BITS, order & ((1 << PLACE_BITS) - 1)
        first = np.flatnonzero(np.append(True, index[1:] != index[:-1]))
        at, counts = index[first], np.diff(np.append(first, len(index)))
        found = slopes.take(source[order], axis=0)
        found *= factor[order][:, None]
        total, repeated = found.take(first, axis=0), counts > 1
        if repeated.any():
            often = counts[repeated]
            total[repeated] = np.add.reduceat(found.take(np.flatnonzero(np.repeat(repeated, counts)), axis=0), np.cumsum(often) - often, axis=0)
        squares = self.squares[at] + np.einsum("ij,ij->i", total, total) / total.shape[1]
        self.squares[at] = squares
        total *= (rate / np.sqrt(squares))[:, None]
        self.vectors[at] = self.vectors.take(at, axis=0) - total


def untrained(counts: np.ndarray, span: int = 2, size: int = 24) -> LogBilinear:
    """A model that knows only how often each symbol stands; groups are runs of symbols.

    With symbols in descending order of their counts, frequent ones have small groups. The roots of the
    shares add up to about 1 in each group: then a probability takes the fewest products on average.
    """
    share = (counts + 0.5) / (counts + 0.5).sum()
    symbols = len(share)
    roots = np.sqrt(share)
    group = (np.cumsum(roots) - roots / 2).astype(np.int64)
    starts = np.append(np.flatnonzero(np.append(True, np.diff(group) > 0)), symbols)
    group_share = np.add.reduceat(share, starts[:-1])
    vectors = np.random.default_rng(23).normal(0, 0.1, ((span + 1) * symbols + len(starts) - 1, size + 1)).astype(np.float32)
    vectors[span * symbols :, -1] = np.log(np.concatenate([share / np.repeat(group_share, np.diff(starts)), group_share]))
    return LogBilinear(vectors, np.full(len(vectors), 0.1, np.float32), starts, share)


def train(contexts: np.ndarray, nexts: np.ndarray, symbols: int, epochs: int = 3) -> LogBilinear:
    """A model of the given steps, each a row of earlier symbols and the next one."""
    random = np.random.default_rng(23)
    model = untrained(np.bincount(nexts, minlength=symbols), contexts.shape[1])
    for _ in range(epochs):
        model.learn(contexts, nexts, random)
    return model
