"""Quality grades by ordinal cumulative-link regression on graded documents.

Grades are ordered (0 is worst). One weight per hashed text feature is shared by all grades; ordered thresholds cut
the weighted sum into grades: P(grade >= k) = logistic(sum - threshold_k). A document so gets an expected grade and,
for selection, the probability of reaching a wanted grade.
"""

from __future__ import annotations

from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.frames import map_texts

FEATURES = 1 << 18
#: Graded documents that the model is fitted on, at most about this many, chosen by a hash of their id.
FIT_ROWS = 16_000
PREFIX_CHARS = 5
#: Words whose features a task remembers, and the length of the longest of them.
REMEMBERED, LONGEST_REMEMBERED = 500_000, 40
#: Features in fewer documents of the sample have weight 0.
RARE = 5
#: Steps of the fit, their size, and the pull of weights towards 0.
STEPS, RATE, DECAY = 100, 0.05, 1e-3


class WordFeatures(dict):
    """Hashed features of a word, remembered for the words met last: its lower-case form, its first letters, and how it
    ends and whether it is in capitals."""

    def __missing__(self, word: str) -> tuple[int, int, int]:
        lower = word.lower()
        found = (_hashed(0, lower.rstrip(".,;:!?")), _hashed(1, lower[:PREFIX_CHARS]),
                 _hashed(2, f"{word[-2:]}{word.upper() == word}"))
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = found
        return found


def _hashed(kind: int, value: str) -> int:
    return crc32(value.encode("utf-8", "surrogatepass"), kind) % FEATURES


def features(text: str | None, known: WordFeatures) -> np.ndarray:
    """Distinct hashed features of a text: those of its words, and the order of magnitude of its length.

    The length stands in for the words that a short text lacks. A null text is like an empty one.
    """
    words = (text or "").split()
    found = set(chain.from_iterable(map(known.__getitem__, set(words))))
    found.add(_hashed(3, str(len(words).bit_length())))
    return np.fromiter(found, np.int32, len(found))


def _sums(weights: np.ndarray, flat: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of the weights of each document's features."""
    totals = np.concatenate(([0.0], np.cumsum(weights[flat])))
    starts = np.concatenate(([0], ends[:-1]))
    return totals[ends] - totals[starts]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_ordinal(lists: list[np.ndarray], grades: np.ndarray, n_grades: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of the likeliest model, by Adam over all rows."""
    frequent = np.bincount(np.concatenate(lists), minlength=FEATURES) >= RARE
    names = np.flatnonzero(frequent)
    place = np.cumsum(frequent) - 1
    lists = [place[v[frequent[v]]] for v in map(np.asarray, lists)]
    flat, size = np.concatenate(lists), len(names)
    lengths = np.array([len(v) for v in lists])
    ends, rows = np.cumsum(lengths), np.repeat(np.arange(len(lists)), lengths)
    reached = [(grades >= k).mean() for k in range(1, n_grades)]
    first = -np.log(np.clip(reached, 1e-3, 1 - 1e-3) / (1 - np.clip(reached, 1e-3, 1 - 1e-3)))
    # Thresholds are a first value and logarithms of steps, which keeps them in order.
    theta = np.concatenate((first[:1], np.log(np.maximum(np.diff(first), 1e-2))))
    weights = np.zeros(size)
    state = [np.zeros(size + n_grades - 1) for _ in range(2)]
    for step in range(1, STEPS + 1):
        cuts = np.cumsum(np.concatenate((theta[:1], np.exp(theta[1:]))))
        above = _logistic(_sums(weights, flat, ends)[:, None] - cuts)
        bounds = np.hstack((np.ones((len(grades), 1)), above, np.zeros((len(grades), 1))))
        slopes = bounds * (1 - bounds)
        at = np.arange(len(grades))
        chance = np.maximum(bounds[at, grades] - bounds[at, grades + 1], 1e-9)
        pull = (slopes[at, grades] - slopes[at, grades + 1]) / chance / len(grades)
        by_cut = np.zeros(n_grades + 1)
        np.add.at(by_cut, grades, -slopes[at, grades] / chance / len(grades))
        np.add.at(by_cut, grades + 1, slopes[at, grades + 1] / chance / len(grades))
        by_cut = np.cumsum(by_cut[1:-1][::-1])[::-1]
        gradient = np.concatenate((np.bincount(flat, pull[rows], size) - DECAY * weights,
                                   by_cut * np.concatenate(([1.0], np.exp(theta[1:])))))
        state[0] = 0.9 * state[0] + 0.1 * gradient
        state[1] = 0.99 * state[1] + 0.01 * gradient**2
        move = RATE * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-6)
        weights, theta = weights + move[:size], theta + move[size:]
    full = np.zeros(FEATURES)
    full[names] = weights
    return full, np.cumsum(np.concatenate((theta[:1], np.exp(theta[1:]))))


def fit(graded: DataFrame, n_grades: int, id_col: str = "doc_id", text_col: str = "text",
        grade_col: str = "grade") -> tuple[np.ndarray, np.ndarray]:
    """Fit the model on documents with a grade from 0 to ``n_grades - 1``; other rows are ignored.

    About ``FIT_ROWS`` documents are used, all if there are fewer. One task fits them; weights and thresholds, of
    fixed size, come back. Without graded documents every weight is 0 and all grades are equally likely.
    """
    graded = graded.where(F.col(grade_col).between(0, n_grades - 1))
    share = min(1.0, FIT_ROWS / max(1, graded.count()))
    sample = (graded.where(F.pmod(F.xxhash64(F.lit("grades"), F.col(id_col)), F.lit(1_000_000)) < share * 1_000_000)
              .select(F.lit(0).alias("all"), F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                      F.col(grade_col).cast("int").alias("grade")))

    def start():
        known = WordFeatures()
        return lambda texts: [[features(text, known) for text in texts]]

    def run(frame):
        frame = frame.sort_values(["id", "grade"])
        weights, cuts = fit_ordinal(list(frame["features"]), frame["grade"].to_numpy(), n_grades)
        return pd.DataFrame({"weights": [weights.astype(np.float32)], "cuts": [cuts]})

    fitted = map_texts(sample, "text", "features array<int>", start).groupBy("all").applyInPandas(run, "weights array<float>, cuts array<double>").first()
    if fitted is None:
        even = np.arange(1, n_grades) / n_grades
        return np.zeros(FEATURES), np.log(even / (1 - even))
    return np.array(fitted["weights"], float), np.array(fitted["cuts"])


def grade_documents(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], wanted: int, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` but for ``text_col``, with ``expected_grade``, ``p_wanted`` and ``kept``.

    ``p_wanted`` is the probability of the grade ``wanted`` or better; documents are kept from one half on. Null
    and empty texts are graded like the shortest ones.
    """
    weights, cuts = model

    def start():
        known = WordFeatures()

        def work(texts):
            sums = np.array([weights[features(text, known)].sum() for text in texts])
            above = _logistic(sums[:, None] - cuts)
            return [above.sum(axis=1), above[:, wanted - 1]]
        return work

    graded = map_texts(docs, text_col, "expected_grade double, p_wanted double", start)
    return graded.withColumn("kept", F.col("p_wanted") >= 0.5)
