"""Token ids of many texts at the cost of encoding each distinct word once, in batches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Ids and lengths of new pieces, one after the other.
Encoded = tuple[np.ndarray, np.ndarray]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes ``start .. start + length - 1`` of each pair, in a row."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


class PieceCache(dict):
    """Numbers pieces as they appear and keeps their ids; starts afresh beyond ``limit`` pieces."""

    def __init__(self, encode: Callable[[list[str]], Encoded], limit: int = 800_000):
        super().__init__()
        self.encode, self.limit = encode, limit
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0
        self.starts, self.lengths = np.zeros(1 << 12, np.int64), np.zeros(1 << 12, np.int64)
        self.known = 0

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number

    def _learn(self) -> None:
        ids, lengths = self.encode(self.new)
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(self.used + 2 * len(ids), np.int32)])
        if self.known + len(lengths) > len(self.lengths):
            room = np.zeros(self.known + 2 * len(lengths), np.int64)
            self.starts = np.concatenate([self.starts[: self.known], room])
            self.lengths = np.concatenate([self.lengths[: self.known], room])
        own = slice(self.known, self.known + len(lengths))
        self.ids[self.used : self.used + len(ids)] = ids
        self.lengths[own] = lengths
        self.starts[own] = self.used + np.cumsum(lengths) - lengths
        self.used += len(ids)
        self.known += len(lengths)
        self.new = []

    def numbers(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The number of each piece of each text; numbers hold until the next call."""
        if len(self) > self.limit or self.used > 16 * self.limit:
            self._reset()
        return [np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces)) for pieces in texts]

    def tokens(self, numbers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        if self.new:
            self._learn()
        flat = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
        lengths = self.lengths[flat]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        cuts = np.cumsum([0, *map(len, numbers)])
        return self.ids[ragged(self.starts[flat], lengths)], np.diff(ends[cuts])
