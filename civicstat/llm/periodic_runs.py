"""Stretches of words that repeat with a period, found in every text with a suffix array.

Two suffixes that agree for exactly ``d`` words and start ``d`` words apart
begin a square (``d`` words, twice) at which the period ends. They lie in
different children of one interval of the sorted suffixes, so it is enough to
look, for the suffixes of all children but the largest, whether the one ``d``
words before or after is in the interval too. Each square is then moved left
while the period holds, which gives the whole run.

Many texts are handled at once as arrays: words count as different in
different texts, so that no repeat crosses from one into the next.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civicstat.llm.common import with_text_results

# A run has at least this many words and holds its period this many times.
SHORTEST = 6
REPEATS = 4
# Words of several texts handled at once; a longer text is handled alone.
WORDS_AT_A_TIME = 100_000


def sorted_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order of all suffixes, and ranks of the blocks of 1, 2, 4 ... symbols that start at each place.

    Two blocks are equal if their ranks are; the last ranks are those of the
    suffixes. A place after the end has rank -1.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    first = np.ones(n + 1, dtype=bool)
    first[1:n] = symbols[order[1:]] != symbols[order[:-1]]
    rank = np.full(n + 1, -1, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(first[:n], np.arange(n), 0))
    levels, size = [rank.astype(np.int32)], 1
    while True:
        several = np.flatnonzero(~(first[:n] & first[1:]))
        if not len(several):
            return order, levels
        at = order[several]
        key = rank[at] * (n + 1) + rank[np.minimum(at + size, n)] + 1
        by = np.argsort(key, kind="stable")
        order[several], key = at[by], key[by]
        first[several[1:]] = key[1:] != key[:-1]
        rank[order[several]] = np.maximum.accumulate(np.where(first[several], several, 0))
        levels.append(rank.astype(np.int32))
        size *= 2


def shared_length(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes at ``a`` and ``b`` share from their start."""
    n, length = len(levels[0]) - 1, np.zeros(len(a), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        rank = levels[k]
        length += (rank[np.minimum(a + length, n)] == rank[np.minimum(b + length, n)]).astype(np.int64) << k
    return length


def intervals(shared: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The widest stretch around each place of ``at`` over which neighbours share as much as there."""
    n, depth = len(shared), shared[at]
    left, right = at.copy(), at + 1
    least, tables = shared, []
    while len(least) and least.max() > 0:
        tables.append(least)
        half = 1 << (len(tables) - 1)
        least = np.minimum(least[:-half], least[half:]) if len(least) > half else least[:0]
    for k in range(len(tables) - 1, -1, -1):
        table, size = tables[k], 1 << k
        start = left - size
        left = np.where((start >= 0) & (table[np.maximum(start, 0)] >= depth), start, left)
        fits = right + size <= n
        right = np.where(fits & (table[np.where(fits, right, 0)] >= depth), right + size, right)
    return left - 1, right - 1


def branching_squares(order: np.ndarray, levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of all squares that do not go on with the same period."""
    n, place = len(order), levels[-1]
    near = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    shared = np.zeros(n, dtype=np.int64)
    shared[near] = shared_length(levels, order[near - 1], order[near])
    low, high = intervals(shared, near)
    by = np.argsort(low * n + high, kind="stable")
    near, low, high = near[by], low[by], high[by]
    # Children of an interval lie between the places where neighbours share just its depth.
    opens = np.ones(len(near), dtype=bool)
    opens[1:] = (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    group = np.cumsum(opens) - 1
    ends = np.where(np.append(opens[1:], True), high, np.append(near[1:], 0) - 1)
    child = {"start": np.concatenate([near, low[opens]]), "end": np.concatenate([ends, near[opens] - 1]),
             "low": np.concatenate([low, low[opens]]), "high": np.concatenate([high, high[opens]]),
             "group": np.concatenate([group, group[opens]])}
    sizes = child["end"] - child["start"] + 1
    by = np.lexsort((sizes, child["group"]))
    smaller = by[:-1][child["group"][by[1:]] == child["group"][by[:-1]]]
    starts, periods = [], []
    for some in np.array_split(smaller, sizes[smaller].sum() // (1 << 20) + 1):
        size = sizes[some]
        which = np.repeat(some, size)
        step = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size)
        suffix = order[child["start"][which] + step]
        depth = shared[np.where(child["start"][which] > child["low"][which],
                                child["start"][which], child["end"][which] + 1)]
        for other, start in ((suffix + depth, suffix), (suffix - depth, suffix - depth)):
            there = np.where(other < 0, -1, place[np.clip(other, 0, n)])
            square = (there >= child["low"][which]) & (there <= child["high"][which]) & (
                (there < child["start"][which]) | (there > child["end"][which]))
            starts.append(start[square])
            periods.append(depth[square])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """Rows ``start, length, period`` of all runs, by start, then period."""
    if len(symbols) < SHORTEST:
        return np.zeros((0, 3), dtype=np.int64)
    order, levels = sorted_suffixes(symbols)
    start, period = branching_squares(order, levels)
    end = start + 2 * period
    for k in range(len(levels) - 1, -1, -1):
        before = start - (1 << k)
        there = np.maximum(before, 0)
        start = np.where((before >= 0) & (levels[k][there] == levels[k][there + period]), before, start)
    length = end - start
    long = length >= np.maximum(SHORTEST, REPEATS * period)
    start, length, period = start[long], length[long], period[long]
    # Multiples of a run's period give the same stretch; the smallest is its period.
    by = np.lexsort((period, length, start))
    start, length, period = start[by], length[by], period[by]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    found = np.stack([start[new], length[new], period[new]], axis=1)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def runs_of_texts(words: list[list[bytes]]) -> list[np.ndarray]:
    """:func:`find_runs` of each list of words, in one go."""
    sizes = np.array([len(w) for w in words])
    first = np.cumsum(sizes) - sizes
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    codes = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
    found = find_runs(codes + np.repeat(np.arange(len(words)), sizes) * len(numbers))
    text = np.searchsorted(first + sizes, found[:, 0], side="right")
    found[:, 0] -= first[text]
    return np.split(found, np.searchsorted(text, np.arange(1, len(words))))


def collapse(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by single spaces, each run reduced to its first period."""
    if len(runs):
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words).decode()


def _results(texts: list[str]) -> list[pa.Array]:
    runs, collapsed, part, held = [], [], [], 0
    for i, text in enumerate(texts):
        part.append(text.encode().split())  # bytes split at the six ASCII spaces only
        held += len(part[-1])
        if held >= WORDS_AT_A_TIME or i == len(texts) - 1:
            found = runs_of_texts(part)
            runs += found
            collapsed += map(collapse, part, found)
            part, held = [], 0
    ends = np.cumsum([0, *map(len, runs)], dtype=np.int32)
    columns = np.concatenate(runs).T if runs else np.zeros((3, 0), dtype=np.int64)
    rows = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns],
                                      names=["start", "length", "period"])
    return [pa.ListArray.from_arrays(pa.array(ends), rows), pa.array(collapsed, pa.string())]


def with_periodic_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` for every whole text.

    Words are parted by ASCII white space and numbered from 0. A run is a
    stretch of words that equals itself moved by its smallest ``period``, holds
    at least 6 words and 4 periods, and cannot be extended. ``runs`` lists
    ``(start, length, period)`` by start, then period; ``collapsed`` is the
    text without the words of any run after its first period, joined by
    single spaces. Null and empty texts have no runs and an empty ``collapsed``.
    Repeated rows and other columns pass through; earlier columns named
    ``runs`` or ``collapsed`` are replaced. A text is held whole by one task.
    """
    return with_text_results(
        docs, text_col, lambda: _results,
        "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
