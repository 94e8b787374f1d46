"""Dimension snapshots: conformed silver dimensions, change reports and validity history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEVICE_COLUMNS = ("device_id", "user_id", "model", "firmware", "activated_on")
USER_COLUMNS = ("user_id", "age_band", "city", "signup_date")
DEVICE_ATTRIBUTES = ("user_id", "model", "firmware", "activated_on")


def conform_devices(snapshot: DataFrame) -> DataFrame:
    """The declared device columns, unchanged; a device listed twice stays twice."""
    return snapshot.select(*DEVICE_COLUMNS)


def conform_users(snapshot: DataFrame) -> DataFrame:
    """The declared user columns, text kept byte for byte."""
    return snapshot.select(*USER_COLUMNS)


def snapshot_days(df: DataFrame, column: str = "snapshot_date") -> DataFrame:
    """Distinct snapshot days with the previous one and their position (a calendar-bounded list)."""
    days = df.select(F.col(column).alias("day")).where(F.col("day").isNotNull()).distinct()
    w = Window.orderBy("day")
    return days.select("day", F.lag("day").over(w).alias("prev_day"), F.row_number().over(w).alias("pos"))


def _set_text(column: str):
    values = F.array_sort(F.collect_set(F.col(column).cast("string")))
    return F.when(F.size(values) > 0, F.concat_ws(",", values))


def device_catalog_changes(devices: DataFrame) -> DataFrame:
    """Attribute changes of each device between consecutive snapshot days.

    A device's attributes on a day are the sorted, comma-joined set of its
    values (so a device listed with two owners compares its set of owners).
    One row per device, day and changed attribute, plus ``added`` and
    ``removed`` rows for devices that appear or disappear.
    """
    per_day = devices.groupBy("device_id", "snapshot_date").agg(
        *[_set_text(a).alias(a) for a in DEVICE_ATTRIBUTES])
    days = F.broadcast(snapshot_days(devices))
    current = (per_day.join(days.where(F.col("prev_day").isNotNull()),
                            per_day.snapshot_date == days.day)
               .select("device_id", "snapshot_date", *[F.col(a).alias(f"new_{a}") for a in DEVICE_ATTRIBUTES],
                       F.lit(True).alias("_now")))
    previous = (per_day.join(days.select(F.col("prev_day").alias("_prev"), F.col("day").alias("_next"))
                             .where(F.col("_prev").isNotNull()),
                             per_day.snapshot_date == F.col("_prev"))
                .select("device_id", F.col("_next").alias("snapshot_date"),
                        *[F.col(a).alias(f"old_{a}") for a in DEVICE_ATTRIBUTES], F.lit(True).alias("_before")))
    both = current.join(previous, ["device_id", "snapshot_date"], "full")
    changes = [F.when(F.col("_now").isNull(), F.struct(F.lit("removed").alias("attribute"),
                                                       F.lit(None).cast("string").alias("old_value"),
                                                       F.lit(None).cast("string").alias("new_value"))),
               F.when(F.col("_before").isNull(), F.struct(F.lit("added").alias("attribute"),
                                                          F.lit(None).cast("string").alias("old_value"),
                                                          F.lit(None).cast("string").alias("new_value")))]
    for a in DEVICE_ATTRIBUTES:
        differs = F.col("_now").isNotNull() & F.col("_before").isNotNull() & ~F.col(f"old_{a}").eqNullSafe(
            F.col(f"new_{a}"))
        changes.append(F.when(differs, F.struct(F.lit(a).alias("attribute"), F.col(f"old_{a}").alias("old_value"),
                                                F.col(f"new_{a}").alias("new_value"))))
    exploded = both.select("device_id", "snapshot_date", F.explode(F.array(*changes)).alias("c"))
    return exploded.where(F.col("c").isNotNull()).select("device_id", "snapshot_date", "c.attribute", "c.old_value",
                                                         "c.new_value")


def user_history(users: DataFrame) -> DataFrame:
    """Validity history of users: one row per user and unchanged run of consecutive snapshot days.

    Snapshot days are numbered over the table's distinct days; a user's rows
    with equal attributes (NULL equals NULL) whose numbers are consecutive form
    one run (gaps-and-islands), so a missing day or a change ends the run.
    """
    days = F.broadcast(snapshot_days(users))
    attrs = ["age_band", "city", "signup_date"]
    rows = (users.select("user_id", "snapshot_date", *attrs).distinct()
            .join(days.select(F.col("day").alias("snapshot_date"), "pos"), "snapshot_date"))
    w = Window.partitionBy("user_id", *attrs).orderBy("pos")
    islands = rows.withColumn("_island", F.col("pos") - F.row_number().over(w))
    runs = islands.groupBy("user_id", *attrs, "_island").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"))
    latest = users.agg(F.max("snapshot_date")).first()[0]
    return runs.select("user_id", "valid_from", "valid_to", *attrs,
                       (F.col("valid_to") == F.lit(latest)).alias("is_current"))


def device_owner_timeline(devices: DataFrame) -> DataFrame:
    """Owner history of devices: one row per device, owner and run of consecutive snapshot days.

    On a hand-over day a device is listed under both owners, so both stretches
    include that day. Snapshot days are numbered over the table's distinct
    days; a day on which the device is missing from the catalog ends a stretch.
    """
    days = F.broadcast(snapshot_days(devices))
    rows = (devices.select("device_id", "user_id", "snapshot_date").where(F.col("user_id").isNotNull()).distinct()
            .join(days.select(F.col("day").alias("snapshot_date"), "pos"), "snapshot_date"))
    w = Window.partitionBy("device_id", "user_id").orderBy("pos")
    islands = rows.withColumn("_island", F.col("pos") - F.row_number().over(w))
    stretches = islands.groupBy("device_id", "user_id", "_island").agg(
        F.min("snapshot_date").alias("owned_from"), F.max("snapshot_date").alias("owned_to"),
        F.count(F.lit(1)).alias("days"))
    latest = devices.agg(F.max("snapshot_date")).first()[0]
    return stretches.select("device_id", "user_id", "owned_from", "owned_to", "days",
                            (F.col("owned_to") == F.lit(latest)).alias("is_current"))
