"""Stretches of text that repeat with a period, found with string synchronising sets.

A run is a stretch of words with a period of at most half its length that no
neighbouring word extends. For each scale of two to the power of k words, a hash
of the following words selects positions: which ones depends only on the words
nearby, so in a run the selected positions repeat with its period too. Two
selected positions with equal words after them thus propose their distance as a
period, and the run is extended from there.

Inside stretches that repeat with a much smaller period, every position would
look alike, so none is selected there. Their periods are known from the smaller
scales, or, up to ten words, from comparing the text with itself; the runs that
form where two such stretches of the same period meet are proposed from their
ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.llm.sources import small_slices

#: Periods that a comparison of the text with itself finds; the first scale takes over from there.
SMALL_PERIODS, FIRST_SCALE = 10, 2
#: Scales whose hashes are kept, to tell how far two places of a text agree.
KEPT_SCALES = 11
NEVER = np.uint64(2**64 - 1)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of stretches whose halves have the given hashes."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(29)


def spans(firsts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``counts[i]`` numbers from ``firsts[i]`` on for every i, and the i of each number."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return firsts[owner] + np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner], owner


def covered(first: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the stretches."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, np.minimum(end, size), -1)
    return change[:-1].cumsum() > 0


class Runs:
    """All runs of a batch of texts, as rows of start, end and period in ``found``.

    ``words`` holds hashes of the texts' words, longest text first, with a hash
    of its own after each text; ``lengths`` holds the texts' numbers of words.
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray):
        self.lengths, self.ends = lengths, np.cumsum(lengths + 1)
        self.scales = [words]
        self.found = np.zeros((0, 3), np.int64)
        for period in range(1, SMALL_PERIODS + 1):
            equal = np.flatnonzero(words[period:] == words[:-period])
            breaks = np.flatnonzero(np.diff(equal, prepend=-2, append=len(words) + 1) != 1)
            start, end = equal[breaks[:-1]], equal[breaks[1:] - 1] + 1 + period
            self.keep(start, end, np.full(len(start), period))
        longest = int(lengths.max(initial=0))
        while len(self.scales) < KEPT_SCALES and 2 << len(self.scales) - 1 <= longest:
            self.scales.append(self.doubled(self.scales[-1], 1 << len(self.scales) - 1))
        scale = FIRST_SCALE
        hashes = self.scales[min(scale, len(self.scales) - 1)]
        while 2 * (3 * (size := 1 << scale) - 1) <= longest:
            twice = self.scales[scale + 1] if scale + 1 < len(self.scales) else self.doubled(hashes, size)
            self.extend(*self.synchronised(hashes, twice, size))
            self.extend(*self.meeting(size))
            scale, hashes = scale + 1, twice

    def within(self, least: int) -> int:
        """End of the texts that have at least so many words."""
        texts = int(np.searchsorted(-self.lengths, -least, "right"))
        return int(self.ends[texts - 1]) if texts else 0

    def doubled(self, hashes: np.ndarray, size: int) -> np.ndarray:
        """Hashes of stretches of ``2 * size`` words from those of ``size`` words, for texts that have as many."""
        part = hashes[:self.within(2 * size)]
        return joined(part[:-size], part[size:]) if len(part) else part

    def keep(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> None:
        """Add runs that hold their period twice; of several periods of one run the smallest counts."""
        long = end - start >= 2 * period
        rows = np.concatenate([self.found, np.stack([start, end, period], 1)[long]])
        rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
        self.found = rows[np.any(np.diff(rows[:, :2], axis=0, prepend=-1) != 0, axis=1)]

    def agreement(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        """Number of equal words from positions a and b > a on, or before them if ``way`` is -1."""
        same = np.zeros(len(a), np.int64)
        going = np.arange(len(a))
        for scale in range(len(self.scales) - 1, -1, -1):
            hashes, size = self.scales[scale], 1 << scale
            top = scale == len(self.scales) - 1
            while len(going):
                step = same[going] if way > 0 else -same[going] - size
                one, two = a[going] + step, b[going] + step
                inside = (one >= 0) & (two < len(hashes))
                equal = going[inside][hashes[one[inside]] == hashes[two[inside]]]
                same[equal] += size
                going = equal if top else going[:0]
            going = np.arange(len(a))
        return same

    def extend(self, a: np.ndarray, b: np.ndarray) -> None:
        """Keep the runs that have the distances of the positions as periods, if there are any."""
        self.keep(a - self.agreement(a, b, -1), b + self.agreement(a, b, 1), b - a)

    def synchronised(self, hashes: np.ndarray, twice: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of selected positions, 3 to 6 times ``size`` words apart, with equal words after them."""
        end = self.within(2 * (3 * size - 1))
        hashes = hashes[:end].copy()
        start, stop, period = self.found.T
        dull = (period <= size // 3) & (stop - start >= size) & (stop <= end)
        if dull.any():
            hashes[covered(start[dull], stop[dull] - size + 1, len(hashes))] = NEVER
        least, width = hashes, 1
        while width < size:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        first, last = hashes[:-size], hashes[size:]
        least = np.minimum(least[:len(last)], last)
        chosen = np.flatnonzero(((least == first) | (least == last)) & (least != NEVER))
        chosen = chosen[chosen < len(twice)]
        after = twice[chosen]
        found, near, apart = [], np.arange(len(chosen)), 0
        while len(near):
            apart += 1
            near = near[near + apart < len(chosen)]
            distance = chosen[near + apart] - chosen[near]
            near, distance = near[distance < 6 * size - 1], distance[distance < 6 * size - 1]
            equal = near[(distance >= 3 * size - 1) & (after[near] == after[near + apart])]
            found.append((chosen[equal], chosen[equal + apart]))
        return tuple(np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*found, strict=True)) if found else (chosen, chosen)

    def meeting(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of positions, 3 to 6 times ``size`` words apart, where long runs of one small period meet."""
        start, end, period = self.found[(self.found[:, 2] <= size // 3) & (self.found[:, 1] - self.found[:, 0] >= 3 * size - 1)].T
        order = np.lexsort((start, period))
        start, end, period = start[order], end[order], period[order]
        meet = np.flatnonzero((period[1:] == period[:-1]) & (start[1:] <= end[:-1]))
        # The first word after the left run lies in the right one; where in the left run do the same words follow?
        shift, owner = spans(period[meet], period[meet])
        place = end[meet][owner]
        fits = self.agreement(place - shift, place, 1) >= period[meet][owner]
        shift, owner = shift[fits], meet[owner[fits]]
        most = np.minimum(np.minimum(end[owner] - start[owner], end[owner + 1] - start[owner + 1]), 6 * size - 2)
        first = shift + np.maximum(0, -(-(3 * size - 1 - shift) // period[owner])) * period[owner]
        turn, which = spans(np.zeros(len(owner), np.int64), np.maximum(0, (most - first) // period[owner] + 1))
        place = end[owner][which]
        return place - first[which] - turn * period[owner][which], place


def runs_of(texts: list[list[bytes]], least: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``least`` words or more in each text: rows of start, length and period, and the text of each row.

    Rows are ordered by text, start and period. Words are compared by 64-bit hashes.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    order = np.argsort(-lengths, kind="stable")
    words = np.fromiter((hash(w) for i in order for w in (*texts[i], (int(i),))), np.int64, int(lengths.sum()) + len(texts))
    runs = Runs(joined(words.view(np.uint64), words.view(np.uint64)), lengths[order])
    start, end, period = runs.found[runs.found[:, 1] - runs.found[:, 0] >= least].T
    place = np.searchsorted(runs.ends, start, "right")
    rows = np.stack([start - (runs.ends - lengths[order] - 1)[place], end - start, period], 1)
    sorted_ = np.lexsort((rows[:, 2], rows[:, 0], order[place]))
    return rows[sorted_], order[place][sorted_]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that repeat an earlier period of a run, joined by one space."""
    if len(runs):
        again = covered(runs[:, 0] + runs[:, 2], runs[:, 0] + runs[:, 1], len(words))
        words = [words[i] for i in np.flatnonzero(~again)]
    return b" ".join(words)


def find_runs(df: DataFrame, text: str = "text", least: int = 12) -> DataFrame:
    """Add the runs of ``least`` words or more in every text, and the text without what they repeat.

    Words are parted by ASCII white space. ``n_words`` counts them; ``runs`` is an
    array of start (a word's number, from 0), length and period in words, ordered by
    start and period; ``collapsed`` keeps the first period of every run. A null or
    empty text has no words, no runs and an empty ``collapsed``. Columns of ``df``
    with the names of the new ones are replaced.
    """
    fields = ("start", "length", "period")

    @F.arrow_udf(f"n_words long, runs array<struct<{', '.join(f'{f}: long' for f in fields)}>>, collapsed binary")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in (part for batch in batches for part in small_slices(batch)):
            texts = [(t or b"").split() for t in part.to_pylist()]
            rows, owner = runs_of(texts, least)
            ends = np.searchsorted(owner, np.arange(len(texts) + 1))
            runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(column) for column in rows.T], fields))
            short = [collapsed(words, rows[a:b]) for words, a, b in zip(texts, ends, ends[1:], strict=False)]
            yield pa.StructArray.from_arrays(
                [pa.array(map(len, texts), pa.int64()), runs, pa.array(short, pa.binary())], ["n_words", "runs", "collapsed"])

    found = find(F.col(text).cast("binary"))
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in ("n_words", "runs", "collapsed")]
    return df.select(*kept, found.alias("__found")).select(
        *kept, "__found.n_words", "__found.runs", F.col("__found.collapsed").cast("string").alias("collapsed"))
