"""Exact deduplication by progressive refinement: length, then a hash of the first characters, then a full hash.

Most texts are told apart by the cheap keys, so only groups that still hold several rows have their whole
content hashed. Only numbers are shuffled, never text: the surviving groups are marked in a bitmap of bounded size that
every task holds. Two groups may share a bit, which costs a needless full hash and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.frames import broadcast_if_small, staged, without_ids

#: The bitmap has this many bits for each surviving group, up to 128 MB in all, and is kept in rows of ``PAGE_BITS``.
GROUP_BITS, MOST_BITS, PAGE_BITS = 64, 1 << 30, 32_768
PREFIX_CHARS = 64


def normalised(text: Column) -> Column:
    """The text that is compared: A-Z lower-cased, every other character as it is, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of equal texts with at least two rows: ``id_col``, ``keep_id`` and ``group_size`` for each row.

    ``keep_id`` is the largest id of the group. Null and empty texts are equal. Rows that repeat an id count
    as rows of their group. Rows whose text is unique are absent; an empty table gives an empty result.
    """
    text = normalised(F.col(text_col))
    docs = docs.select(F.col(id_col), F.col(text_col), F.octet_length(text).alias("n"))
    lengths = staged(docs.groupBy("n").count().where("count > 1").select("n"), "lengths")
    docs = docs.join(broadcast_if_small(lengths), "n", "left_semi")
    docs = docs.withColumn("prefix", F.xxhash64("n", F.substring(text, 1, PREFIX_CHARS)))
    prefixes = staged(docs.groupBy("prefix").count().where("count > 1").select("prefix"), "prefixes")
    place = F.pmod("prefix", F.lit(min(MOST_BITS, GROUP_BITS * prefixes.count() + 1)))
    page, bit = F.floor(place / PAGE_BITS).alias("page"), place % PAGE_BITS
    pages = prefixes.groupBy(page).agg(F.bitmap_construct_agg(bit).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    alike = docs.withColumn("page", page).join(F.broadcast(pages), "page").where(F.getbit(byte, (bit % 8).cast("int")) == 1)
    full = F.sha2(normalised(F.col(text_col)), 256)
    hashed = staged(alike.select(F.col(id_col), "n", F.unhex(full).alias("content")), "content-hashes")
    groups = staged(hashed.groupBy("n", "content").agg(F.max(id_col).alias("keep_id"), F.count("*").alias("group_size"))
                    .where("group_size > 1"), "equal-texts")
    return hashed.join(broadcast_if_small(groups), ["n", "content"]).select(id_col, "keep_id", "group_size")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: that with the largest id.

    Of rows that repeat both id and text one stays. All columns stay as they are.
    """
    groups = staged(copy_groups(docs, id_col, text_col), "copy-groups")
    kept = without_ids(docs, groups.where(F.col(id_col) != F.col("keep_id")), id_col)
    repeated = groups.where(F.col(id_col) == F.col("keep_id")).groupBy(id_col).count().where("count > 1").select(id_col)
    if repeated.isEmpty():
        return kept
    key = F.sha2(normalised(F.col(text_col)), 256)
    once = (docs.join(repeated, id_col, "left_semi").select(F.struct(*docs.columns).alias("row"), id_col, key.alias("key"))
            .groupBy(id_col, "key").agg(F.first("row").alias("row")).select("row.*"))
    return without_ids(kept, repeated, id_col).unionByName(once)
