"""Near-duplicate groups by Order MinHash sketches and banded alignment.

A text is a sequence of words; its k-mers are runs of five words, each labelled with how often it has occurred so
far. A sketch takes the few k-mers of smallest hash and keeps them in text order, so that two texts share it in
line with their edit similarity, not just their sets of k-mers. Texts that share one of several sketches are
candidates; an alignment within a band around the diagonal then counts the k-mers that stand in the same order in
both, and their share decides.

Many texts may share a sketch and still differ, as form letters do. All pairs of a small group are compared. In a large
one all texts meet one of them, the centre, and if some are not like it, the group is split by the k-mers that most of its
texts lack, rarest first. Text that most of them share makes no new groups then. Texts that may be similar by that common text
alone stay together. Groups whose texts are all linked by now, over whatever others, are done.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.components import components
from pulsegrid.llm.frames import broadcast_if_small, map_arrays, staged, without_ids, words

KMER_WORDS = 5
SIMILARITY = 0.8
#: Sketches per text and k-mers in each. At a similarity of 0.8 all sketches of a pair differ once in 40,000 times.
SKETCHES, SKETCH_KMERS = 20, 3
#: Up to this many texts outside a group's main component meet all others of the group: at first, when none is linked yet,
#: and then. If there are more, each text meets the centre and the one before it in order of length.
FEW_AT_FIRST, FEW = 16, 256
#: Texts of a large group that tell what most of it has in common.
JUDGES = 15
_ODD = (np.random.default_rng(5).integers(1, 2**63, (2, SKETCHES), dtype=np.uint64) << np.uint64(1)) | np.uint64(1)


def kmers(hashes: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words, given the words' hashes; a shorter, non-empty text is one run."""
    hashes = hashes.astype(np.uint64)
    n = max(1, len(hashes) - KMER_WORDS + 1) if len(hashes) else 0
    out = np.zeros(n, np.uint64)
    for k in range(min(KMER_WORDS, len(hashes))):
        out = (out ^ hashes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def labelled(runs: np.ndarray) -> np.ndarray:
    """K-mer hashes changed by how often the k-mer has occurred before, so that repeats count."""
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    first = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    if first.all():
        return runs
    place = np.arange(len(runs))
    seen = place - np.maximum.accumulate(np.where(first, place, 0))
    out = np.empty_like(runs)
    out[order] = (ordered ^ seen.astype(np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.where(np.isin(place, order[seen > 0]), out, runs)


def sketches(hashes: np.ndarray) -> np.ndarray:
    """The Order MinHash sketches of a text, each as one number; empty for a text without words."""
    runs = labelled(kmers(hashes))
    if not len(runs):
        return np.zeros(0, np.int64)
    few = min(SKETCH_KMERS, len(runs))
    out = np.zeros(SKETCHES, np.uint64)
    # A few sketches at a time where the text is long, so that their mixed hashes stay small.
    step = max(1, min(SKETCHES, (1 << 18) // len(runs)))
    for at in range(0, SKETCHES, step):
        mixed = (runs ^ _ODD[0, at:at + step, None]) * _ODD[1, at:at + step, None]
        mixed ^= mixed >> np.uint64(32)
        least = np.sort(np.argpartition(mixed, few - 1, axis=1)[:, :few], axis=1)
        for column in runs[least].T:
            out[at:at + step] = (out[at:at + step] ^ column) * np.uint64(0x165667B19E3779F9)
            out[at:at + step] ^= out[at:at + step] >> np.uint64(31)
    return out.view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Share of k-mers that two texts have in common in the same order, of all k-mers of both, given word hashes.

    Labelled k-mers occur once in each text, so those in common pair up their places. Pairs outside a band around
    the diagonal are left out: texts that reach ``SIMILARITY`` are never shifted by more k-mers than they may
    differ in. The alignment is the longest run of pairs that rises in both texts.
    """
    a, b = labelled(kmers(a)), labelled(kmers(b))
    total = len(a) + len(b)
    if not total or min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return float(not total)
    band = int(total * (1 - SIMILARITY) / (1 + SIMILARITY)) + 1
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= band
    places = at_b[near][np.argsort(at_a[near])]
    if (np.diff(places) > 0).all():
        same = len(places)
    else:
        ends: list[int] = []  # smallest last place of a rising run of each length
        for place in places.tolist():
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
        same = len(ends)
    return same / (total - same)


def lacking(words: np.ndarray, common: np.ndarray) -> np.ndarray:
    """K-mers of a text, given its word hashes, that are not among the sorted ones in ``common``, in order of their numbers."""
    return np.setdiff1d(labelled(kmers(words)).view(np.int64), common, assume_unique=True)


def in_most(texts: list[np.ndarray]) -> np.ndarray:
    """K-mers that more than half of the texts have, given word hashes, in order of their numbers."""
    runs, counts = np.unique(np.concatenate([labelled(kmers(t)).view(np.int64) for t in texts]), return_counts=True)
    return runs[2 * counts > len(texts)]


def _reach(shared: Column, n: Column) -> Column:
    """K-mers that a text similar to one of ``n`` can have at most, if the two have up to ``shared`` in common."""
    return F.floor(shared * 9 / 4).cast("int") - n


def _meetings(groups: DataFrame, few_texts: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of the texts ``rep`` of groups ``key`` to compare; ``side`` tells the centre of a mixed group.

    It is 1 for ``a``, 2 for ``b`` and 0 if the group needs no further round. Texts of one ``component`` are linked already,
    so groups within one are left out. Where up to ``few_texts`` are outside the group's main component, each meets all others
    within its ``reach``.
    """
    parts = groups.groupBy("key", "component").agg(F.count("*").alias("size"), F.max("lead").alias("centre"))
    keys = (parts.groupBy("key").agg(F.sum("size").alias("size"), F.max(F.struct("size", "component")).alias("main"),
                                     F.max("centre")["rep"].alias("centre"))
            .withColumn("outside", F.col("size") - F.col("main.size")).where("outside > 0"))
    members = groups.join(keys, "key")
    few = members.where(F.col("outside") <= few_texts).select("key", "rep", "n", "reach", "component", "main")
    across = (few.where("component != main.component").alias("x")
              .join(few.alias("y"), F.expr("x.key = y.key and x.component != y.component and x.n <= y.reach and y.n <= x.reach"))
              .select(F.col("x.rep").alias("rep"), F.col("y.rep").alias("other"), F.lit(False).alias("is_centre")))
    # Parts keep a large group from ending in one task; its texts are told apart by their centre, not by these neighbours.
    part = F.pmod(F.xxhash64("rep"), F.ceil(F.col("size") / 10_000))
    order = Window.partitionBy("key", part).orderBy("n", "rep")
    before = F.lag(F.struct("rep", "component")).over(order)
    others = F.array("centre", F.when(before["component"] != F.col("component"), before["rep"]))
    around = (members.where(F.col("outside") > few_texts).withColumn("others", others)
              .select("rep", "centre", F.explode(F.array_distinct("others")).alias("other")).where("rep != other")
              .select("rep", "other", (F.col("other") == F.col("centre")).alias("is_centre")))
    return (across.unionByName(around)
            .select(F.least("rep", "other").alias("a"), F.greatest("rep", "other").alias("b"),
                    F.when(~F.col("is_centre"), 0).when(F.col("other") < F.col("rep"), 1).otherwise(2).alias("side"))
            .groupBy("a", "b").agg(F.max("side").alias("side")))


def _shared_leads(groups: DataFrame, known: DataFrame) -> DataFrame:
    """``known`` with the greatest ``lead`` in any group of each text, so that groups of nearly the same texts have one centre."""
    members = groups.join(known, "rep")
    greatest = members.groupBy("key").agg(F.max("lead").alias("shared"))
    shared = members.join(greatest, "key").groupBy("rep").agg(F.max("shared").alias("shared"))
    return staged(known.join(shared, "rep", "left").select("rep", F.coalesce("shared", "lead").alias("lead")), "leads")


def _around(pairs: DataFrame) -> DataFrame:
    """The pairs of a text ``rep`` and the ``centre`` of its group, with their other columns."""
    return (pairs.where("side > 0").withColumns({"centre": F.expr("if(side = 1, a, b)"), "rep": F.expr("if(side = 1, b, a)")})
            .drop("a", "b", "side"))


def _common(pairs: DataFrame, texts: DataFrame, kind: str) -> DataFrame:
    """What most texts around each ``centre`` have in common, as k-mers ``common``, judged by a few of them.

    Any k-mers would do for right results; those that most texts have leave the fewest others to look at.
    """
    def judge(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"centre": frame["centre"][:1], "common": [in_most(list(frame["words"]))]})

    order = Window.partitionBy("centre").orderBy(F.xxhash64("rep"), "rep")
    few = _around(pairs).withColumn("place", F.row_number().over(order)).where(F.col("place") <= JUDGES).select("centre", "rep")
    return (few.join(texts.select(F.col("id").alias("rep"), "words"), "rep").select("centre", "words")
            .groupBy("centre").applyInPandas(judge, f"centre {kind}, common array<bigint>"))


def _split(met: DataFrame, linked: DataFrame) -> DataFrame:
    """New groups ``key`` of the texts ``rep`` around centres, unless all texts there are linked by now.

    Similar texts share a k-mer that isn't common around their centre, or else all that they share is common there. The first
    kind is a group for each such k-mer, rarest first. The second are the texts that consist of common k-mers so far that another
    one around the centre can be similar.
    """
    around = _around(met).join(linked, "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    apart = F.min("component") != F.max("component")
    mixed = around.groupBy("centre").agg(apart.alias("apart"), F.min("n").alias("least")).where("apart").drop("apart")
    # Two similar texts have at least 4/9 of both texts' k-mers in common, and the shorter has at least 4/5 of the longer one's. So
    # in any order of all k-mers, one that they share is among so many first ones of both texts.
    n = F.col("n")
    most = n - F.ceil((n + F.greatest("least", F.ceil(n * 4 / 5))) * 4 / 9).cast("int") + 1
    around = staged(around.join(mixed, "centre").withColumn("most", most), "around")
    first = around.select("centre", "rep", "component", F.explode(F.slice("fresh", F.lit(1), F.col("most"))).alias("kmer"))
    shared = first.groupBy("centre", "kmer").agg(apart.alias("apart")).where("apart").drop("apart")
    company = first.join(shared, ["centre", "kmer"]).select("centre", "rep").distinct()
    runs = (around.join(company, ["centre", "rep"], "left_semi").withColumn("others", F.size("fresh"))
            .select("centre", "rep", "n", "component", "most", "others", F.explode("fresh").alias("kmer")))
    # K-mers of one text, or only of texts that are linked, link nothing new, but they count among the first ones.
    shared = runs.groupBy("centre", "kmer").agg(F.count("*").alias("size"), apart.alias("apart")).where("apart").drop("apart")
    of_text = Window.partitionBy("centre", "rep")
    rare = (runs.join(shared, ["centre", "kmer"])
            .withColumns({"place": F.row_number().over(of_text.orderBy("size", "kmer")), "kept": F.count("*").over(of_text)})
            .where("place <= kept - others + most")
            .select("rep", "n", _reach(n - F.col("others") + F.col("kept"), n).alias("reach"),
                    F.xxhash64("centre", "kmer").alias("key")))
    plain = around.select("centre", "rep", "n", _reach(n - F.size("fresh"), n).alias("reach"))
    lengths = plain.groupBy("centre", "n").agg(F.max("reach").alias("reach"))
    within = F.expr("x.centre = y.centre and x.n <= y.reach and y.n <= x.reach")
    plain = (plain.alias("x").join(lengths.alias("y"), within, "left_semi")
             .select("rep", "n", "reach", F.xxhash64("centre").alias("key")))
    new = staged(rare.unionByName(plain), "split")
    return new.join(new.groupBy("key").agg(F.count("*").alias("size")).where("size > 1").select("key"), "key")


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``group_id`` of every document: the smallest id of its group of near-duplicates.

    Texts are compared as lower-case words without punctuation. Two texts are linked from a similarity of 0.8,
    and groups are the connected texts. Texts without words, null ones included, are alone. Rows that share an
    id count as one document, and rows without an id are left out. First, equal word sequences are folded into one
    representative. Those that share a sketch are a group. In a large group they are compared with its centre, the text
    that meets most others over all its groups, and if some are not like the centre, those with a k-mer in common that most
    texts lack are a group of the next round. A centre is in none of the groups that follow from it, so the rounds end.
    """
    hashes = F.transform(words(F.col(text_col)), lambda w: F.xxhash64(w))

    def start():
        def work(values):
            numbers, ends = values.values.to_numpy(), values.offsets.to_numpy()
            return [[sketches(numbers[a:b]) for a, b in zip(ends[:-1], ends[1:])]]
        return work

    texts = docs.select(F.col(id_col).alias("id"), hashes.alias("words")).where(F.col("id").isNotNull())
    keyed = texts.select("id", F.size("words").alias("n"), F.xxhash64("words").alias("h1"), F.hash("words").alias("h2"), "words")
    sketched = staged(map_arrays(keyed, "words", "sketches array<bigint>", start), "sketches")
    same = ["n", "h1", "h2"]
    classes = staged(sketched.where("n > 0").groupBy(*same).agg(F.min("id").alias("rep"), F.first("sketches").alias("sketches"),
                                                                F.count("*").alias("rows")), "texts")

    runs = F.greatest(F.col("n") - KMER_WORDS + 1, F.lit(1)).alias("n")
    buckets = (classes.select("rep", runs, F.posexplode("sketches").alias("i", "sketch"))
               .select("rep", "n", F.xxhash64("i", "sketch").alias("key")))
    sizes = buckets.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    buckets = staged(buckets.join(sizes, "key"), "buckets")
    known = staged(buckets.groupBy("rep").agg(F.sum("size").alias("meets")), "known")
    chosen = staged(texts.join(broadcast_if_small(known.select(F.col("rep").alias("id"))), "id", "left_semi")
                    .dropDuplicates(["id"]), "candidates")

    def compare(frames):
        for frame in frames:
            pairs = list(zip(frame.pop("words_a"), frame.pop("words_b"), frame["side"], frame.pop("common")))
            frame["alike"] = [aligned_similarity(x, y) >= SIMILARITY for x, y, _, _ in pairs]
            texts = [y if side == 1 else x for x, y, side, _ in pairs]
            frame["fresh"] = [lacking(t, common) if side else [] for t, (_, _, side, common) in zip(texts, pairs)]
            frame["n"] = [max(1, len(t) - KMER_WORDS + 1) for t in texts]
            yield frame[["a", "b", "side", "alike", "fresh", "n"]]

    kind = dict(docs.dtypes)[id_col]
    known = known.select("rep", F.struct("meets", "rep").alias("lead"))
    leads = _shared_leads(buckets.where(F.col("size") > FEW_AT_FIRST).select("rep", "key"), known)
    few_texts, grouped = FEW_AT_FIRST, buckets.select("rep", "key", "n", _reach(F.col("n"), F.col("n")).alias("reach"))
    linked = known.select("rep", F.col("rep").alias("component")).limit(0)
    while True:
        labelled_groups = (grouped.join(leads, "rep").join(linked, "rep", "left")
                           .withColumn("component", F.coalesce("component", "rep")))
        pairs = staged(_meetings(staged(labelled_groups, "labelled"), few_texts), "pairs")
        side = pairs.agg(F.max("side")).first()[0]
        if side is None:
            break
        common = staged(_common(pairs, chosen, kind), "common")
        met = staged(pairs.join(chosen.select(F.col("id").alias("a"), F.col("words").alias("words_a")), "a")
                     .join(chosen.select(F.col("id").alias("b"), F.col("words").alias("words_b")), "b")
                     .withColumn("centre", F.expr("case side when 1 then a when 2 then b end")).join(common, "centre", "left")
                     .select("a", "b", "side", "words_a", "words_b", "common")
                     .mapInPandas(compare, f"a {kind}, b {kind}, side int, alike boolean, fresh array<bigint>, n int"), "met")
        links = met.where("alike").select("a", "b").union(linked)
        linked = staged(components(links).withColumnRenamed("node", "rep"), "linked")
        if not side:
            break
        few_texts, leads, grouped = FEW, known, _split(met, linked)
    # Equal texts follow their representative. Only texts in company need a look-up.
    groups = (classes.join(linked, "rep", "left").where("component is not null or rows > 1")
              .select(*same, F.coalesce("component", "rep").alias("component")))
    return (sketched.select("id", *same).join(broadcast_if_small(staged(groups, "text-groups")), same, "left")
            .groupBy("id").agg(F.min("component").alias("component"))
            .select(F.col("id").alias(id_col), F.coalesce("component", "id").alias("group_id")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that with the smallest id; columns stay."""
    groups = staged(near_groups(docs, id_col, text_col), "near-groups")
    return without_ids(docs, groups.where(F.col(id_col) != F.col("group_id")), id_col)
