"""Periodic runs in the words of each text, found through a run-length grammar.

Recompression shortens a sequence of words in turns: equal neighbours become one
block, then pairs of neighbours become one symbol. Equal stretches shrink alike, so
the levels answer how far two places agree in a few steps, and a repetition of any
length soon is a single block. Candidates come from harmonic grids: a run of four
periods q holds four equal words among the places that q divides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words, of whole texts, that are put into one grammar.
WORDS_AT_ONCE = 1 << 18
#: A run repeats its period this often at least, and has this many words.
LEAST_PERIODS, LEAST_WORDS = 4, 6
#: A level that shortens the sequence by less than this share is the last.
LEAST_GAIN = 0.001
RUNS = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))


class Grammar:
    """Levels of a word sequence, one behind the other; a symbol is known by its place in them.

    ``names`` are equal only for equal stretches of words. ``first`` and ``last`` are a
    symbol's outer children in the level below, ``parent`` its symbol in the level above.
    The sequence must begin and end with a word that occurs nowhere else.
    """

    def __init__(self, words: np.ndarray):
        names, widths, levels, self.next_name = words.astype(np.int64), np.ones(len(words), np.int64), [], int(words.max()) + 1
        begin = blocks = np.zeros(len(words), bool)
        first = last = np.full(len(words), -1)
        base, step = 0, 0
        while True:
            joined = self._equal(names) if step % 2 == 0 else self._pairs(names, step)
            steady = step % 2 == 1 and joined.sum() < LEAST_GAIN * len(names)
            begin = np.flatnonzero(~np.r_[False, joined])
            parent = np.full(len(names), -1) if steady else base + len(names) + np.cumsum(~np.r_[False, joined]) - 1
            levels.append((names, widths, first, last, parent, blocks))
            if steady:
                break
            end = np.r_[begin[1:], len(names)] - 1
            names, widths, blocks = self._renamed(names, begin, end, step), np.add.reduceat(widths, begin), (end > begin) & (step % 2 == 0)
            first, last = base + begin, base + end
            base, step = base + len(parent), step + 1
        self.names, self.widths, self.first, self.last, self.parent, self.blocks = (np.concatenate(x) for x in zip(*levels))

    def _equal(self, names: np.ndarray) -> np.ndarray:
        return names[1:] == names[:-1]

    def _pairs(self, names: np.ndarray, step: int) -> np.ndarray:
        """Which neighbours join: the left one of one random half of all names, the right one of the other."""
        side = (names.astype(np.uint64) + np.uint64(step)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40) & np.uint64(1)
        at = np.flatnonzero(side[:-1] < side[1:])
        _, which, often = np.unique(names[at] << 32 | names[at + 1], return_inverse=True, return_counts=True)
        joined = np.zeros(len(names) - 1, bool)
        # A pair that occurs once can't be part of a repetition.
        joined[at[often[which] > 1]] = True
        return joined

    def _renamed(self, names: np.ndarray, begin: np.ndarray, end: np.ndarray, step: int) -> np.ndarray:
        out, merged = names[begin], np.flatnonzero(end > begin)
        second = (end - begin)[merged] if step % 2 == 0 else names[end[merged]]
        distinct, which = np.unique(out[merged] << 32 | second, return_inverse=True)
        out[merged] = self.next_name + which
        self.next_name += len(distinct)
        return out

    def agree(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How many words from places ``a`` and ``b`` on are equal, to the right or to the left."""
        near, far, way = (self.first, self.last, 1) if forward else (self.last, self.first, -1)
        a, b, total, left = a.copy(), b.copy(), np.zeros(len(a), np.int64), np.arange(len(a))
        while len(left):
            x, y = a[left], b[left]
            up, over = self.parent[x], self.parent[y]
            same = self.names[x] == self.names[y]
            rise = same & (up >= 0) & (near[up] == x) & (near[over] == y) & (self.names[up] == self.names[over])
            # Within two blocks of the same symbol, all that both have left is equal.
            rest = np.minimum(np.abs(far[up] - x), np.abs(far[over] - y)) + 1
            steps = np.where((up >= 0) & self.blocks[up] & self.blocks[over], rest, 1)
            total[left] += np.where(same & ~rise, steps * self.widths[x], 0)
            a[left] = np.where(rise, up, np.where(same, x + way * steps, near[x]))
            b[left] = np.where(rise, over, np.where(same, y + way * steps, near[y]))
            left = left[same | (near[x] >= 0)]
        return total


def _grid_chains(words: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """Rows (period, first, last): chains of places a period apart, each of which may begin four periods of a run.

    There, four words on the period's grid are equal, and so are those behind them. All are in one text.
    """
    chains = [np.zeros((0, 3), np.int64)]
    for period in range(1, int(np.diff(apart).max()) // LEAST_PERIODS + 1):
        on_grid = words[::period]
        equal = on_grid[1:] == on_grid[:-1]
        same = equal
        for k in range(1, LEAST_PERIODS - 1):
            same = same[:-1] & equal[k:]
        at = np.flatnonzero(same) * period
        at = at[(words[at + 1] == words[at + 1 + period]) & (words[at + 1] == words[at + 1 + 2 * period])]
        at = at[np.searchsorted(apart, at) == np.searchsorted(apart, at + (LEAST_PERIODS - 1) * period)]
        if len(at):
            breaks = np.flatnonzero(np.diff(at) > period)
            first, last = at[np.r_[0, breaks + 1]], at[np.r_[breaks, len(at) - 1]]
            chains.append(np.column_stack([np.full(len(first), period), first, last]))
    return np.concatenate(chains)


def runs_of(words: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs in several texts, by start and period.

    ``words`` are numbers of words. At the places ``apart``, the first, the last and those
    between texts, stand words that occur nowhere else.
    """
    chains = _grid_chains(words, apart)
    if not len(chains):
        return np.zeros((0, 3), np.int64)
    # The grammar takes only texts with a candidate.
    texts = np.zeros(len(apart), bool)
    texts[np.searchsorted(apart, chains[:, 1]) - 1] = True
    place = np.flatnonzero(np.repeat(texts, np.diff(np.r_[apart, len(words)])) | np.isin(np.arange(len(words)), apart))
    period, at, last = chains[:, 0], *np.searchsorted(place, chains[:, 1:].T)
    grammar, found = Grammar(words[place]), []
    while len(at):
        ahead, behind = grammar.agree(at, at + period, True), grammar.agree(at - 1, at + period - 1, False)
        start, length = at - behind, behind + period + ahead
        found.append(np.column_stack([start, length, period])[length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)])
        # Go on with the first place of the chain that does not lie in the run as a whole.
        inside = start + length - (LEAST_PERIODS - 1) * period - at
        at = at + period * np.maximum(1, -(-inside // period))
        go_on = at <= last
        period, at, last = period[go_on], at[go_on], last[go_on]
    rows = np.concatenate(found)
    rows[:, 0] = place[rows[:, 0]]
    rows = rows[np.lexsort(rows.T[[2, 1, 0]])]
    # Multiples of a run's period find the same stretch again.
    return rows[np.r_[True, (np.diff(rows[:, :2], axis=0) != 0).any(axis=1)]] if len(rows) else rows


def _describe(texts: list[list[bytes]]) -> tuple[list[np.ndarray], list[bytes]]:
    """The runs of each text, given as words, and the text without its repetitions."""
    names = defaultdict(count().__next__)
    ends = np.cumsum([0] + [len(text) for text in texts])
    words = np.fromiter(map(names.__getitem__, chain.from_iterable(texts)), np.int64, ends[-1])
    apart = ends + np.arange(len(ends))
    rows = runs_of(np.insert(words, ends, len(names) + np.arange(len(ends))), apart)
    owner = np.searchsorted(apart, rows[:, 0]) - 1
    rows[:, 0] -= apart[owner] + 1
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    runs, collapsed = [], []
    for text, low, high in zip(texts, bounds[:-1].tolist(), bounds[1:].tolist()):
        own = rows[low:high]
        if low < high:
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, own[:, 0] + own[:, 2], 1)
            np.add.at(edges, own[:, 0] + own[:, 1], -1)
            text = [text[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
        runs.append(own)
        collapsed.append(b" ".join(text))
    return runs, collapsed


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The periodic runs in each text, and the text without them.

    Words are separated by ASCII white space and numbered from 0. A run is a stretch
    with a smallest period q, at least four times as long as q and six words long, that
    can't be extended. ``runs`` lists (start, length, period) by start, then period.
    ``collapsed`` has the words joined by one space, of each run only the first q. One
    row per input row; NULL and empty texts have no runs and collapse to an empty text.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size, begin = [], 0, 0
            for at, text in enumerate(batch.column(1), 1):
                held.append((text.as_py() or b"").split())
                size += len(held[-1])
                if size >= WORDS_AT_ONCE or at == len(batch):
                    runs, collapsed = _describe(held)
                    listed = [[dict(zip(("start", "length", "period"), r)) for r in own.tolist()] for own in runs]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, len(held)), pa.array(listed, RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                                     names=["id", "runs", "collapsed"])
                    held, size, begin = [], 0, at

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary"))
    found = rows.mapInArrow(read, f"id {rows.schema['id'].dataType.simpleString()}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.withColumnRenamed("id", id_col)


def summarize(found: DataFrame) -> DataFrame:
    """Per document of ``find_runs``: the number of runs, the one that repeats most often, and digests of all runs and of the collapsed text.

    Of runs that repeat equally often, the first is named, of those the one with the smallest period; without a run, all four of its columns are NULL.
    """
    most = F.array_max(F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r.alias("run"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    best = found.withColumn("best", most["run"])
    return best.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                       F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                       F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
