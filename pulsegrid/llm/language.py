"""Language identification by rank-order profiles of character n-grams.

A profile lists a language's most frequent n-grams in order. A document is given the language whose profile its
own most frequent n-grams are least out of place in.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.frames import map_texts

#: N-grams are told apart by this many hash values; a profile keeps the most frequent ones.
BUCKETS, PROFILE = 1 << 16, 400
#: Labelled documents that profiles are learned from, at most about this many, chosen by a hash of their id.
FIT_ROWS = 40_000
#: Characters counted at a time; n-grams don't cross these pieces.
PIECE = 1 << 20
UNDETERMINED = "und"


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None, letters: np.ndarray) -> np.ndarray | None:
    """Occurrences of hashed n-grams of one to three characters within words; None for a text without letters."""
    total = None
    for at in range(0, len(text or ""), PIECE):
        codes = np.frombuffer(text[at:at + PIECE].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = letters[codes]
        if not letter.any():
            continue
        codes = np.where(letter, codes, 32)
        codes = np.concatenate(([32], codes[np.concatenate(([True], letter[1:] | letter[:-1]))], [32])).astype(np.uint64)
        inner = codes != 32
        one = codes * np.uint64(0x9E3779B97F4A7C15)
        two = (one[:-1] ^ (codes[1:] << np.uint64(21))) * np.uint64(0xC2B2AE3D27D4EB4F)
        three = (two[:-1] ^ (codes[2:] << np.uint64(42))) * np.uint64(0x165667B19E3779F9)
        grams = np.concatenate((one[inner], two[inner[:-1] | inner[1:]], three[inner[1:-1]])) >> np.uint64(48)
        counts = np.bincount(grams.astype(np.int64), minlength=BUCKETS)
        total = counts if total is None else total + counts
    return total


def learn_profiles(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Profiles of the languages of labelled documents: ``lang``, ``bucket`` and ``rank`` from 0.

    Learns from about ``FIT_ROWS`` documents with text and language, from all if there are fewer.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    share = min(1.0, FIT_ROWS / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64(F.lit("profiles"), F.col(id_col)), F.lit(1_000_000)) < share * 1_000_000)

    def count(frames):
        letters = letter_table()
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                total = np.zeros(BUCKETS, np.int64)
                for text in texts:
                    counts = ngram_counts(text, letters)
                    total += 0 if counts is None else counts
                used = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})

    counts = (sample.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
              .mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "bucket")
    return (counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < PROFILE)
            .select("lang", "bucket", "rank"))


class Profiles:
    """Profiles in memory, from (language, bucket, rank) entries: at most ``PROFILE`` for each language."""

    def __init__(self, entries: list[tuple[str, int, int]]):
        self.letters = letter_table()
        self.langs = sorted({lang for lang, _, _ in entries})
        self.ranks = np.full((len(self.langs), BUCKETS), PROFILE, np.int32)
        for lang, bucket, rank in entries:
            self.ranks[self.langs.index(lang), bucket] = rank
        # Documents rank equally frequent n-grams by how common these are in all languages.
        self.order = np.argsort(np.argsort(self.ranks.sum(axis=0), kind="stable")) if self.langs else None

    def closest(self, text: str | None) -> tuple[str, float]:
        """The closest language and how close it is, from 0 to 1."""
        counts = ngram_counts(text, self.letters) if self.langs else None
        if counts is None:
            return UNDETERMINED, 0.0
        used = np.flatnonzero(counts)
        key = self.order[used] - counts[used] * BUCKETS
        if len(used) > PROFILE:
            top = np.argpartition(key, PROFILE)[:PROFILE]
            used, key = used[top], key[top]
        used = used[np.argsort(key)]
        out_of_place = np.abs(self.ranks[:, used] - np.arange(len(used))).sum(axis=1)
        best = int(out_of_place.argmin())
        return self.langs[best], float(1 - out_of_place[best] / (PROFILE * len(used)))


def identify_languages(docs: DataFrame, profiles: DataFrame, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` but for ``text_col``, with ``lang_pred`` and ``score`` (0 to 1) of its text.

    Texts that are null or without a letter get ``und`` and 0, as do all texts when there are no profiles.
    """
    entries = [tuple(row) for row in profiles.select("lang", "bucket", "rank").collect()]

    def start():
        closest = Profiles(entries).closest
        return lambda texts: list(zip(*map(closest, texts))) or [[], []]

    return map_texts(docs, text_col, "lang_pred string, score double", start)


def has_letters(text: Column) -> Column:
    """Whether a text has a letter, and so a language; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
