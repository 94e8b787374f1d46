"""Periodic runs of words: stretches that repeat the same words at least three times over.

A run of period q is where words q apart are the same. For each period, a grid of places lies so close that every run
covers one of them (a harmonic grid: the longer the period, the fewer places). From a place that matches the word one
period on, the longest common extensions to both sides give the whole run.

Extensions are looked up, not compared word by word. Only the suffixes that start at a difference cover are sorted, 4 of
13 places. Of any two places, some common shift below 13 leads to two of these, so a few words are compared up to there
and the rest is the least common prefix between the two in sorted order, found by a sparse table of minima.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pulsegrid.llm.frames import map_arrays, spaced_words

#: A run has at least this many words, and this many times its period.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: The difference cover: every number below ``CYCLE`` is a difference of two entries, modulo ``CYCLE``.
CYCLE, COVER = 13, np.array([0, 1, 3, 9])
_IN_COVER = np.isin(np.arange(CYCLE), COVER)
_COVER_INDEX = np.cumsum(_IN_COVER) - 1
#: For a place modulo ``CYCLE`` and a distance, the shift that leads both ends into the cover.
_SHIFT = np.array([[next(h for h in range(CYCLE) if _IN_COVER[(i + h) % CYCLE] and _IN_COVER[(i + d + h) % CYCLE])
                    for d in range(CYCLE)] for i in range(CYCLE)])


def common_words(words: np.ndarray, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words are the same from places ``i`` and ``j`` on, compared one by one up to ``most``."""
    same, active = np.zeros(len(i), np.int64), np.arange(len(i))
    for k in range(int(most.max(initial=0))):
        active = active[k < most[active]]
        active = active[words[i[active] + k] == words[j[active] + k]]
        same[active] += 1
    return same


def _ranks(order: np.ndarray, differs: np.ndarray) -> np.ndarray:
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.concatenate(([0], np.cumsum(differs)))
    return ranks


class Extensions:
    """Longest common extensions to the right of two places of ``words``, which ends with a word found nowhere else."""

    def __init__(self, words: np.ndarray):
        blocks = len(words) // CYCLE + 1
        fresh = words.min() - 1 - np.arange((blocks + 1) * CYCLE - len(words))
        self.words = words = np.concatenate((words, fresh))
        places = (np.arange(blocks)[:, None] * CYCLE + COVER).ravel()
        # Sort the sampled suffixes by their first 13 words, then by twice as many each time. A cycle on from a sampled
        # place lies another one, four samples later.
        columns = [words[places + k] for k in range(CYCLE)]
        order = np.lexsort(columns[::-1])
        ranks = _ranks(order, np.any([c[order[1:]] != c[order[:-1]] for c in columns], axis=0))
        levels, ahead = [ranks], len(COVER)
        while ranks.max() < len(places) - 1:
            keys = ranks * len(places) + np.concatenate((ranks[ahead:], np.zeros(min(ahead, len(ranks)), np.int64)))
            order = np.argsort(keys, kind="stable")
            ranks = _ranks(order, np.diff(keys[order]) != 0)
            levels.append(ranks)
            ahead *= 2
        a, b = order[:-1].copy(), order[1:].copy()
        for level in reversed(levels[:-1]):
            ahead //= 2
            same = level[a] == level[b]
            a[same] += ahead
            b[same] += ahead
        prefixes = places[a] - places[order[:-1]] + common_words(words, places[a], places[b], np.full(len(a), CYCLE))
        self.ranks, self.least = ranks, [prefixes]
        while 2 << len(self.least) - 1 <= len(prefixes):
            half, last = 1 << len(self.least) - 1, self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words are the same from places ``i`` and ``j`` on, which differ."""
        shift = _SHIFT[i % CYCLE, (j - i) % CYCLE]
        same = common_words(self.words, i, j, shift)
        far = np.flatnonzero(same == shift)
        a, b = (self.ranks[p // CYCLE * len(COVER) + _COVER_INDEX[p % CYCLE]] for p in (i[far] + shift[far], j[far] + shift[far]))
        a, b = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(b - a)[1] - 1
        for k in np.unique(level):
            at = level == k
            same[far[at]] += np.minimum(self.least[k][a[at]], self.least[k][b[at] - (1 << k)])
        return same


def _grid_matches(words: np.ndarray, sizes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grid places and periods where eight words in a row match those one period on, to either side of the place.

    ``sizes`` of the texts fall, so those long enough for a period come first and end at ``ends``.
    """
    places, periods = [], []
    for period in range(1, int(sizes[0]) // LEAST_PERIODS + 1):
        least = max(LEAST_WORDS, LEAST_PERIODS * period)
        end = ends[np.searchsorted(-sizes, -least, side="right") - 1]
        step = least - period  # so many matches in a row does the shortest run have
        found = np.flatnonzero(words[:end - period:step] == words[period:end:step]) * step
        places.append(found)
        periods.append(np.full(len(found), period))
    at, period = np.concatenate(places), np.concatenate(periods)
    few = np.full(len(at), (LEAST_WORDS - LEAST_WORDS // LEAST_PERIODS) // 2)
    right = common_words(words, at, at + period, few) == few
    back = words[::-1]
    left = common_words(back, len(words) - 1 - at, len(words) - 1 - at - period, np.minimum(few, at + 1)) == few
    return at[right | left], period[right | left]


def find_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and smallest period of every run in some texts, in this order.

    ``words`` holds numbers for the words of all texts one after the other, ``sizes`` how many each text has. A run is as
    long as its period holds, at least 24 words and three periods.
    """
    none = (np.zeros(0, np.int64),) * 4
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] >= LEAST_WORDS]
    if not len(order):
        return none
    # Texts by falling length, each with a word of its own at the end that no run can cross.
    first = (np.cumsum(sizes) - sizes)[order]
    sizes = sizes[order]
    ends = np.cumsum(sizes + 1)
    source = np.arange(ends[-1]) + np.repeat(first - (ends - sizes - 1), sizes + 1)
    laid = np.where(np.isin(np.arange(ends[-1]), ends - 1), -1 - np.arange(ends[-1]), words[np.minimum(source, len(words) - 1)])
    at, period = _grid_matches(laid, sizes, ends)
    if not len(at):
        return none

    # Extensions are made for the texts with matches alone.
    text = np.searchsorted(ends, at, side="right")
    chosen = np.repeat(np.isin(np.arange(len(sizes)), text), sizes + 1)
    at, laid = (np.cumsum(chosen) - 1)[at], laid[chosen]
    right = Extensions(laid)(at, at + period)
    left = Extensions(np.append(laid[::-1], laid.min() - 1))(len(laid) - at, len(laid) - at - period)
    length = left + right + period
    runs = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, length, period, text = (at - left)[runs], length[runs], period[runs], text[runs]
    start = np.flatnonzero(chosen)[start] - (ends - sizes - 1)[text]
    # Multiples of a period give the same run; the smallest comes first.
    text = order[text]
    by = np.lexsort((period, length, start, text))
    text, start, length, period = text[by], start[by], length[by], period[by]
    new = np.ones(len(by), bool)
    new[1:] = (np.diff(text) != 0) | (np.diff(start) != 0) | (np.diff(length) != 0)
    text, start, length, period = text[new], start[new], length[new], period[new]
    by = np.lexsort((period, start, text))
    return text[by], start[by], length[by], period[by]


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the periodic runs of each text and the text without their repeats, in place of the text.

    ``runs`` lists start (word number from 0), length and period of every run by start, then period. ``collapsed`` keeps
    of each run its first period alone, and joins the words by one space. Words are parted by ASCII white space and
    compared exactly. Null and blank texts have no runs and collapse to an empty text. Rows with equal ids are apart.
    Columns named like the two new ones are replaced.
    """
    def start():
        def work(texts: pa.Array):
            words, sizes = spaced_words(texts)
            numbers = pc.dictionary_encode(words).indices.to_numpy().astype(np.int64)
            text, start, length, period = find_runs(numbers, sizes)
            offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
            runs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([start, length, period], ["start", "length", "period"]))
            first = (np.cumsum(sizes) - sizes)[text] + start
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, first + period, 1)
            np.add.at(depth, first + length, -1)
            kept = np.cumsum(depth[:-1]) == 0
            ends = np.concatenate(([0], np.cumsum(kept)))[np.concatenate(([0], np.cumsum(sizes)))].astype(np.int32)
            collapsed = pc.binary_join(pa.ListArray.from_arrays(ends, words.filter(pa.array(kept))), " ")
            return [runs, collapsed]
        return work

    return map_arrays(docs, text_col, "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string", start)
