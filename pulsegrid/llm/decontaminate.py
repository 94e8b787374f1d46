"""Benchmark decontamination: SimHash fingerprints of item-sized windows, found by multi-index Hamming blocks.

For each benchmark item, windows of the item's own length are taken from the documents wherever they share a
five-word shingle with it; elsewhere the similarity is 0. Windows and items get 64-bit SimHash fingerprints of
their shingles. Two fingerprints within ``RADIUS`` bits differ in at most ``BLOCK_FLIPS`` bits of at least one of
four 16-bit blocks, so looking each block up among the items' blocks with up to that many bits flipped finds
every pair within the radius. Exact weighted shingle similarity then decides. All steps are SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.frames import bound, broadcast_if_small, staged, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BLOCKS = 4
BLOCK_FLIPS = 3
RADIUS = BLOCKS * (BLOCK_FLIPS + 1) - 1
#: A window as similar as ``SIMILARITY`` to an item of n shingles shares all but a ninth of them, so of every fifth
#: shingle at least one is shared if n is 10 or more. Documents are looked up at these alone; with shorter items, at all.
STEP = 5


def shingles(text: Column, step: int = 1) -> Column:
    """Hashes of the runs of five words of a text that begin at every ``step``-th word; shorter texts have none."""
    def of(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS, F.lit(step))
        run = lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)])
        return F.when(F.size(w) >= SHINGLE_WORDS, F.transform(starts, run))

    hashed = F.transform(words(text), lambda w: F.xxhash64(w))
    return F.coalesce(bound(hashed, of), F.array().cast("array<long>"))


def simhash(values: Column) -> Column:
    """64-bit SimHash of an array of hashes; a value that occurs n times votes n times."""
    def bit(b: Column) -> Column:
        ones = F.aggregate(values, F.lit(0).cast("long"),
                           lambda n, v: n + F.call_function("shiftrightunsigned", v, b).bitwiseAND(F.lit(1)))
        return F.call_function("shiftleft", F.when(ones * 2 > F.size(values), 1).otherwise(0).cast("long"), b)

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda h, b: h.bitwiseOR(bit(b)))


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two shingle arrays; the weight of a shingle is how often it occurs."""
    def occurrences(array: Column, value: Column) -> Column:
        return F.size(F.filter(array, lambda x: x == value))

    shared = F.aggregate(F.array_intersect(a, b), F.lit(0),
                         lambda n, v: n + F.least(occurrences(a, v), occurrences(b, v)))
    return shared / (F.size(a) + F.size(b) - shared)


def _blocks(fingerprint: Column) -> Column:
    """The four 16-bit blocks of a fingerprint with their numbers."""
    return F.array(*[F.struct(F.lit(i).alias("block"),
                              F.shiftrightunsigned(fingerprint, 16 * i).bitwiseAND(F.lit(0xFFFF)).alias("bits"))
                     for i in range(BLOCKS)])


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark items that documents contain: ``id_col``, ``item_col``, ``start_word`` and ``similarity``.

    One row for each document and item, with the most similar window. Case and punctuation don't matter. Items
    and documents of fewer than five words, null or empty, match nothing. Rows that share an id count as one
    document, and items that share an id as one item. Without documents or items the result is empty.
    """
    items = staged(benchmark.select(F.col(item_col).alias("item"), shingles(F.col(item_text_col)).alias("item_shingles"))
                   .where(F.size("item_shingles") > 0).distinct(), "benchmark-items")
    anchors = staged(items.select(F.size("item_shingles").alias("length"), F.posexplode("item_shingles").alias("at", "shingle"))
                     .distinct(), "benchmark-shingles")

    shortest = items.agg(F.min(F.size("item_shingles"))).first()[0]
    step = STEP if shortest is not None and shortest >= 2 * STEP else 1
    texts = docs.select(F.col(id_col).alias("id"), shingles(F.col(text_col), step).alias("shingles"))
    windows = staged(texts.select("id", F.posexplode("shingles").alias("pos", "shingle"))
                     .join(broadcast_if_small(anchors), "shingle")
                     .select("id", "length", F.greatest(F.col("pos") * step - F.col("at"), F.lit(0)).alias("start"))
                     .distinct(), "leak-windows")
    starts = windows.groupBy("id").agg(F.collect_set(F.struct("start", "length")).alias("windows"))
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(broadcast_if_small(starts), "id")
    cut = lambda w: F.struct(w["start"].alias("start"), F.slice("shingles", w["start"] + 1, w["length"]).alias("window"))
    found = staged(found.select("id", "windows", shingles(F.col("text")).alias("shingles"))
                   .select("id", F.explode(F.transform("windows", cut)).alias("w")).select("id", "w.*")
                   .where(F.size("window") > 0).withColumn("fingerprint", simhash(F.col("window"))), "fingerprints")

    flips = F.expr(f"filter(sequence(0, 65535), x -> bit_count(x) <= {BLOCK_FLIPS})")
    index = (items.select(simhash(F.col("item_shingles")).alias("item_fingerprint")).distinct()
             .select("item_fingerprint", F.explode(_blocks(F.col("item_fingerprint"))).alias("b"))
             .select("item_fingerprint", "b.block", "b.bits", F.explode(flips).alias("flip"))
             .select("item_fingerprint", "block", F.col("bits").bitwiseXOR(F.col("flip")).alias("bits")))
    near = (found.select("fingerprint").distinct()
            .select("fingerprint", F.explode(_blocks(F.col("fingerprint"))).alias("b"))
            .select("fingerprint", "b.block", "b.bits").join(index, ["block", "bits"])
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS)
            .select("fingerprint", "item_fingerprint").distinct())
    fingerprints = items.withColumn("item_fingerprint", simhash(F.col("item_shingles")))
    scored = (found.join(near, "fingerprint").join(fingerprints, "item_fingerprint")
              .withColumn("similarity", similarity(F.col("window"), F.col("item_shingles")))
              .where(F.col("similarity") >= SIMILARITY))
    best = scored.groupBy("id", "item").agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col),
                       (-F.col("best.before")).alias("start_word"), "best.similarity")
