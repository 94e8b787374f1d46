"""The operators applied to the tables of one folder: ``documents``, ``labels``, ``benchmark`` and ``pages``.

Every job takes ``(spark, root)`` and reads ``<root>/<table>.parquet`` whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm import (
    decontaminate, exact_dedup, html_text, language, mixing, near_dedup, quality, repeated_bytes, simhash, token_counts,
)
from pulsegrid.llm.frames import staged, table

#: Three curricula with integrals 3, 1 and 2: one source fades out, one stays level, one grows.
CURRICULA = (((0.0, 4.0), (1.0, 2.0)), ((0.0, 1.0), (1.0, 1.0)), ((0.0, 1.0), (1.0, 3.0)))


def grade_quality(spark: SparkSession, root: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is probably good enough to train on.

    Grades come from the labels: 0 for toxic, 1 for poor and 2 for good text.
    """
    docs = table(spark, root, "documents").select("doc_id", "text")
    labels = table(spark, root, "labels").where("quality is not null or toxic is not null")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    model = quality.fit(docs.join(labels.select("doc_id", grade.alias("grade")), "doc_id"), n_grades=3)
    return quality.grade_documents(docs, model, wanted=2)


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a training mix of one and a half times the corpus takes of every document, in training order."""
    docs = staged(table(spark, root, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")),
                  "sizes")
    plan = mixing.plan_mix(docs, CURRICULA)
    return (plan.select("row.doc_id", "size", "source_size", "target", "taken", F.col("readings.at").alias("moments"))
            .orderBy(F.get("moments", F.lit(0)).asc_nulls_last(), "doc_id"))


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, with the item, its place and the similarity."""
    return decontaminate.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def count_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 2,048.

    ``tokenizer`` is the path of a tokenizer file, by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return token_counts.count_tokens(table(spark, root, "documents"), file.read())


def deduplicate_exactly(spark: SparkSession, root: str) -> DataFrame:
    """For every document the equal one that stays, the size of its group and the digest of its text."""
    docs = table(spark, root, "documents")
    groups = staged(exact_dedup.copy_groups(docs), "copy-groups").distinct()
    own = docs.select("doc_id", F.sha2(exact_dedup.normalised(F.col("text")), 256).alias("text_sha256"))
    return (own.join(groups, "doc_id", "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"), "text_sha256"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document by profiles learned from three quarters of them; the others are held out."""
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = language.learn_profiles(docs.where(~held_out))
    return language.identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), profiles)


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page without menus, adverts and other parts around it."""
    return html_text.extract_text(table(spark, root, "pages").select("page_id", "url", "html"))


def cut_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is left without passages of 50 bytes and more that an earlier one has."""
    cut = repeated_bytes.cut_repeated(table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one that stays."""
    groups = near_dedup.near_groups(table(spark, root, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("group_id"))


def link_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id among all that its links lead to."""
    groups = simhash.group_by_fingerprint(table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
