"""A small causal self-attention model over subword ids, in numpy.

What a place in the text says about the next subword is counted over all training text: which
subwords follow a subword at each distance, and which follow a pair.  These distributions are the
values of an attention layer.  Its queries and keys, learned by gradient steps, decide how much
each earlier place counts.  As the weights sum to one, so do the chances of all subwords.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HEADWAY = 8  # subwords scored per window; as many before them are context only
CONTEXT = 2 * HEADWAY
NEAR = 4  # distances with a table of their own; places further back share the last one
# Classes of subwords: of the latest subword, of each one of the latest pair, of places further back.
FINE, PAIR, FAR = 1536, 192, 1024


def classes_of(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A class for every id, and each id's share of its class, from the ids' training counts.

    The most frequent ids are classes of their own, the others share an eighth of the classes.
    """
    order = np.argsort(-counts, kind="stable")
    own = size - size // 8
    classes = np.empty(len(counts), "i4")
    classes[order[:own]] = np.arange(len(order[:own]))
    if len(counts) > own:
        weight = np.cumsum(counts[order[own:]] + 0.01)
        classes[order[own:]] = own + np.minimum(weight * (size - own) / weight[-1], size - own - 1).astype("i4")
    smooth = counts + 0.01
    return classes, (smooth / np.bincount(classes, smooth, size)[classes]).astype("f4")


@dataclass
class Vocabulary:
    """The classes of all subword ids for each counted table.  The last id is the end of a text."""
    fine: np.ndarray
    fine_share: np.ndarray
    pair: np.ndarray
    pair_share: np.ndarray
    far: np.ndarray
    far_share: np.ndarray

    def used(self) -> tuple[np.ndarray, ...]:
        """Which classes hold any id: of the pair, the latest subword, places further back."""
        return tuple(np.bincount(classes, minlength=size) > 0 for classes, size in ((self.pair, PAIR), (self.fine, FINE), (self.far, FAR)))

    @classmethod
    def of(cls, counts: np.ndarray) -> Vocabulary:
        return cls(*classes_of(counts, FINE), *classes_of(counts, PAIR), *classes_of(counts, FAR))


def windows_of(ids: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows in which every id of every text is predicted exactly once.

    Returns the windows of CONTEXT + 1 ids, which context places lie before the text, and where the
    last HEADWAY ids, the predicted ones, lie in ``ids`` (-1 beyond the text).  The place before a
    text's first id holds ``end``.
    """
    sizes = np.diff(bounds)
    number = -(-sizes // HEADWAY)
    text = np.repeat(np.arange(len(sizes)), number)
    first = bounds[:-1][text] + HEADWAY * (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number))
    at = (first[:, None] + np.arange(-HEADWAY - 1, HEADWAY)[None]).astype("i4")
    start, stop = bounds[:-1][text][:, None], bounds[1:][text][:, None]
    windows = np.where((at >= start) & (at < stop), ids[np.clip(at, 0, max(0, len(ids) - 1))] if len(ids) else end, end)
    return windows, at[:, :CONTEXT] < start - 1, np.where(at[:, HEADWAY + 1:] < stop, at[:, HEADWAY + 1:], -1)


# For each predicting place and each context place of a window: how far back it lies.
_BACK = np.arange(HEADWAY)[:, None] + HEADWAY - np.arange(CONTEXT)[None]
_FARTHER = np.clip(_BACK, 1, NEAR) - 1
_FARTHEST = _BACK > 0
_LATEST = (slice(None), np.arange(HEADWAY), np.arange(HEADWAY) + HEADWAY)
# The counted tables, one after another: classes that follow a pair, the latest subword, one further back.
TABLES = ((PAIR ** 2, PAIR), (FINE, FINE), (NEAR * FAR, FAR))
STARTS = np.cumsum([0, *(rows * width for rows, width in TABLES)])
CELLS = int(STARTS[-1])
AT_ONCE = 5_000  # windows counted at a time


def _cells(windows: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cell behind every value, in each table: of the latest pair, the latest subword, each context place."""
    fine, pairs, far = words.fine[windows[:, HEADWAY:]], words.pair[windows[:, HEADWAY - 1:]], words.far[windows]
    pair = (pairs[:, :-2] * PAIR + pairs[:, 1:-1]) * PAIR + pairs[:, 2:]
    farther = (_FARTHER[None] * FAR + far[:, None, :CONTEXT]) * FAR + far[:, HEADWAY + 1:, None]
    return pair, fine[:, :-1] * FINE + fine[:, 1:], farther


def count_cells(ids: np.ndarray, bounds: np.ndarray, end: int, words: Vocabulary, total: np.ndarray | None = None) -> np.ndarray:
    """How often each cell occurs in the given texts, added to ``total`` if there is one."""
    total = np.zeros(CELLS, "i8") if total is None else total
    windows, missing, at = windows_of(ids, bounds, end)
    for first in range(0, len(windows), AT_ONCE):
        part = slice(first, first + AT_ONCE)
        real = at[part] >= 0
        usable = real[:, :, None] & ~missing[part][:, None, :] & (_BACK > 0)[None]
        whole = real.all(axis=1) & ~missing[part].any(axis=1)  # no need to choose among their cells
        for rows, every in ((whole, True), (~whole, False)):
            for cells, chosen, a, b in zip(_cells(windows[part][rows], words), (real, real, usable), STARTS[:-1], STARTS[1:]):
                cells = (cells[:, _FARTHEST] if cells.ndim == 3 else cells) if every else cells[chosen[rows]]
                np.add.at(total[a:b], cells.ravel().astype("i8"), 1)  # much faster than with short integers
    return total


class AttentionModel:
    """Attention over the places before a subword; slot 0 stands for the pair just before it."""

    def __init__(self, words: Vocabulary, cells: np.ndarray, width: int = 8, seed: int = 7):
        noise = np.random.default_rng(seed)
        self.words = words
        self.counts = [cells[a:b].reshape(shape).astype("f4") for a, b, shape in zip(STARTS[:-1], STARTS[1:], TABLES)]
        self.totals = [n.sum(axis=1, dtype="f8").astype("f4") for n in self.counts]
        self.chances: list[np.ndarray] = []
        self.rest = [(n + 0.1 * used) / (n + 0.1 * used).sum() for n, used in zip((n.sum(axis=0, dtype="f8") for n in self.counts), words.used())]
        self.queries, self.keys = (noise.normal(0, 0.3, (FINE, width)).astype("f4") for _ in range(2))
        self.distance = np.where(np.arange(CONTEXT) == 0, 1.0, -1.0).astype("f4")
        self.pair = np.full(FINE, 2.0, "f4")

    def settle(self) -> None:
        """Turn the counts into chances once the attention has learned; single counts matter less the rarer their context."""
        self.chances = [((n + SMOOTHING * rest) / (total[:, None] + SMOOTHING)).astype("f4").ravel()
                        for n, total, rest in zip(self.counts, self.totals, self.rest)]
        del self.counts, self.totals

    def _weights(self, windows: np.ndarray, missing: np.ndarray) -> tuple[np.ndarray, ...]:
        fine = self.words.fine[windows]
        q, k = self.queries[fine[:, HEADWAY:CONTEXT]], self.keys[fine[:, :CONTEXT]]
        odds = np.empty((len(windows), HEADWAY, CONTEXT + 1), "f4")
        odds[:, :, 0] = self.pair[fine[:, HEADWAY:CONTEXT]]
        np.add(np.matmul(q, k.transpose(0, 2, 1)), np.where(_BACK < 0, np.float32(-60), self.distance[np.maximum(_BACK, 0)]), out=odds[:, :, 1:])
        begins = np.flatnonzero(missing.any(axis=1))
        odds[begins, :, 1:] -= np.float32(60) * missing[begins][:, None, :]
        np.exp(np.minimum(odds, 60, out=odds), out=odds)
        odds /= odds.sum(axis=2, keepdims=True)
        return odds, q, k, fine

    def log_chances(self, windows: np.ndarray, missing: np.ndarray) -> np.ndarray:
        """log10 of the chance of each window's last HEADWAY ids."""
        weight = self._weights(windows, missing)[0]
        pair, latest, farther = (chance[cells] for chance, cells in zip(self.chances, _cells(windows, self.words)))
        new = windows[:, HEADWAY + 1:]
        own = weight[:, :, 1:][_LATEST]
        farther[_LATEST] = 0
        far = np.einsum("wij,wij->wi", weight[:, :, 1:], farther)
        return np.log10(far * self.words.far_share[new] + weight[:, :, 0] * pair * self.words.pair_share[new]
                        + own * latest * self.words.fine_share[new])

    def gradient(self, windows: np.ndarray, missing: np.ndarray, real: np.ndarray) -> np.ndarray:
        """The change of the mean log-chance with queries, keys and biases, summed over the windows, and how many ids there were.

        Each predicted subword is first taken out of the counts, so that they do not know it.
        """
        weight, q, k, fine = self._weights(windows, missing)
        new = windows[:, HEADWAY + 1:]
        pair, latest, farther = [
            (np.maximum(n.ravel()[cells] - 1, 0) + SMOOTHING * rest[cells % len(rest)])
            / (np.maximum(total[cells // len(rest)] - 1, 0) + SMOOTHING)
            for n, total, rest, cells in zip(self.counts, self.totals, self.rest, _cells(windows, self.words))]
        farther *= self.words.far_share[new][:, :, None]
        farther[_LATEST] = latest * self.words.fine_share[new]
        value = np.concatenate([(pair * self.words.pair_share[new])[:, :, None], farther], axis=2)
        gain = value / (weight * value).sum(axis=2, keepdims=True) - 1
        error = -weight * gain * real[:, :, None]
        near = error[:, :, 1:]
        return np.concatenate([
            _rows(fine[:, HEADWAY:CONTEXT].ravel(), near @ k, FINE).ravel(),
            _rows(fine[:, :CONTEXT].ravel(), near.transpose(0, 2, 1) @ q, FINE).ravel(),
            np.bincount(np.maximum(_BACK, 0).ravel(), near.sum(axis=0).ravel(), CONTEXT),
            np.bincount(fine[:, HEADWAY:CONTEXT].ravel(), error[:, :, 0].ravel(), FINE), [real.sum()]])

    @property
    def learned(self) -> np.ndarray:
        """Queries, keys and biases in one array."""
        return np.concatenate([x.ravel() for x in (self.queries, self.keys, self.distance, self.pair)])

    @learned.setter
    def learned(self, values: np.ndarray) -> None:
        at = 0
        for name in ("queries", "keys", "distance", "pair"):
            old = getattr(self, name)
            setattr(self, name, values[at:at + old.size].reshape(old.shape).astype("f4"))
            at += old.size


class Adam:
    """Gradient steps whose size adapts to each value."""

    def __init__(self, size: int, rate: float = 0.05):
        self.mean, self.square, self.step, self.rate = np.zeros(size), np.zeros(size), 0, rate

    def change(self, gradient: np.ndarray) -> np.ndarray:
        self.step += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.99 * self.square + 0.01 * gradient ** 2
        return self.rate * (self.mean / (1 - 0.9 ** self.step)) / (np.sqrt(self.square / (1 - 0.99 ** self.step)) + 1e-7)


SMOOTHING = 10.0  # weight of the overall distribution within each counted one


def _rows(keys: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum rows with the same key."""
    rows = rows.reshape(len(keys), -1)
    return np.stack([np.bincount(keys, column, size) for column in rows.T], axis=1)
