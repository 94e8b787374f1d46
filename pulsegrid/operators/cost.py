"""Cost accounting from the warehouse job log and the storage inventory.

The job log may list a job once while running and again when done, and may
repeat rows; every report starts from distinct rows. Bytes are summed as
integers before any price is applied, so results do not depend on the order
of summation, and rounded values use exact integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.columns import (
    GIB, LAYERS, TIB, USD_PER_GIB_ACTIVE, USD_PER_GIB_LONG_TERM, USD_PER_TIB_BILLED, origin_of, ratio_half_up,
    usd_for_billed,
)
from pulsegrid.sources.landing import filter_days

COST_COLUMNS = ("cost_date", "category", "component", "metric", "value", "unit")
QUERY_METRICS = (("queries", "count"), ("bytes_processed", "bytes"), ("bytes_billed", "bytes"),
                 ("estimated_cost", "usd"))
STORAGE_METRICS = (("active_logical_bytes", "bytes"), ("long_term_logical_bytes", "bytes"),
                   ("estimated_monthly_cost", "usd"))


def finished_queries(jobs: DataFrame) -> DataFrame:
    """Distinct job-log rows of finished query jobs, with ``cost_date`` and ``origin``."""
    return (jobs.where((F.col("job_type") == "QUERY") & (F.col("state") == "DONE")).distinct()
            .withColumn("cost_date", F.to_date("creation_time"))
            .withColumn("origin", origin_of("user_email")))


def query_cost(jobs: DataFrame) -> DataFrame:
    """Per creation day and origin: query count, bytes processed and billed, and USD."""
    agg = finished_queries(jobs).groupBy("cost_date", "origin").agg(
        F.count(F.lit(1)).alias("queries"),
        F.coalesce(F.sum("total_bytes_processed"), F.lit(0)).alias("bytes_processed"),
        F.coalesce(F.sum("total_bytes_billed"), F.lit(0)).alias("bytes_billed"))
    return agg.withColumn("estimated_cost", usd_for_billed("bytes_billed"))


def inventory_as_of(inventory: DataFrame, cost_days: DataFrame) -> DataFrame:
    """Pair each cost day with the latest inventory day on or before it.

    Both inputs are reduced to distinct days (a calendar-bounded list) and a
    running maximum over the merged list finds the pairing.
    """
    inv = inventory.select(F.col("inventory_date").alias("day")).distinct().withColumn("_inv", F.lit(1))
    days = cost_days.select(F.col("cost_date").alias("day")).distinct().withColumn("_inv", F.lit(0))
    w = Window.orderBy("day", F.col("_inv").desc()).rowsBetween(Window.unboundedPreceding, 0)
    merged = inv.unionByName(days).withColumn(
        "inventory_date", F.max(F.when(F.col("_inv") == 1, F.col("day"))).over(w))
    return merged.where(F.col("_inv") == 0).select(F.col("day").alias("cost_date"), "inventory_date")


def storage_cost(inventory: DataFrame, cost_days: DataFrame, layers=LAYERS) -> DataFrame:
    """Per cost day and layer: active and long-term logical bytes and the monthly price.

    Each cost day uses the latest inventory on or before it; a layer without
    tables, or a day without any inventory yet, reports zero bytes.
    """
    per_inventory = inventory.groupBy("inventory_date", F.col("table_schema").alias("layer")).agg(
        F.sum(F.when(F.col("storage_tier") == "ACTIVE", F.col("total_logical_bytes"))).alias("active"),
        F.sum(F.when(F.col("storage_tier") == "LONG_TERM", F.col("total_logical_bytes"))).alias("long_term"))
    pairing = F.broadcast(inventory_as_of(inventory, cost_days))
    layer_list = F.explode(F.array(*[F.lit(layer) for layer in layers])).alias("layer")
    grid = pairing.select("cost_date", "inventory_date", layer_list)
    joined = grid.join(per_inventory, ["inventory_date", "layer"], "left")
    active = F.coalesce(F.col("active"), F.lit(0)).cast("long")
    long_term = F.coalesce(F.col("long_term"), F.lit(0)).cast("long")
    price = (active.cast("double") / F.lit(float(GIB)) * F.lit(USD_PER_GIB_ACTIVE)
             + long_term.cast("double") / F.lit(float(GIB)) * F.lit(USD_PER_GIB_LONG_TERM))
    return joined.select("cost_date", "layer", active.alias("active_logical_bytes"),
                         long_term.alias("long_term_logical_bytes"), price.alias("estimated_monthly_cost"))


def cost_daily(jobs: DataFrame, inventory: DataFrame, cost_days: DataFrame | None = None) -> DataFrame:
    """Daily cost in long form: query metrics per origin and storage metrics per layer.

    ``cost_days`` (column ``cost_date``) defaults to every creation day of the job log.
    """
    if cost_days is None:
        cost_days = jobs.select(F.to_date("creation_time").alias("cost_date")).distinct()
    queries = query_cost(jobs).join(F.broadcast(cost_days.distinct()), "cost_date")
    q_long = queries.select(
        "cost_date", F.lit("query").alias("category"), F.col("origin").alias("component"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                                    F.lit(u).alias("unit")) for m, u in QUERY_METRICS])))
    storage = storage_cost(inventory, cost_days)
    s_long = storage.select(
        "cost_date", F.lit("storage").alias("category"), F.col("layer").alias("component"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                                    F.lit(u).alias("unit")) for m, u in STORAGE_METRICS])))
    return q_long.unionByName(s_long).select(*COST_COLUMNS)


def expected_cost_rows(cost: DataFrame, layers=LAYERS) -> DataFrame:
    """The 13 cost rows every day should have: 4 pipeline query metrics and 3 metrics per layer."""
    expected = [("query", "pipeline", m) for m, _ in QUERY_METRICS] + [
        ("storage", layer, m) for layer in layers for m, _ in STORAGE_METRICS]
    combos = F.array(*[F.struct(F.lit(c).alias("category"), F.lit(k).alias("component"), F.lit(m).alias("metric"))
                       for c, k, m in expected])
    return cost.select("cost_date").distinct().select("cost_date", F.inline(combos))


def cost_coverage(cost: DataFrame, layers=LAYERS) -> DataFrame:
    """Expected daily cost rows that are missing."""
    keys = ["cost_date", "category", "component", "metric"]
    return expected_cost_rows(cost, layers).join(cost.select(*keys), keys, "left_anti")


def cost_by_origin(jobs: DataFrame, as_of) -> DataFrame:
    """Month-to-date finished query cost by day and origin, sorted by day then origin."""
    start = F.trunc(F.lit(as_of), "month")
    scoped = finished_queries(jobs).where((F.col("cost_date") >= start) & (F.col("cost_date") <= F.lit(as_of)))
    agg = scoped.groupBy(F.col("cost_date").alias("day"), "origin").agg(
        F.count(F.lit(1)).alias("queries"),
        F.coalesce(F.sum("total_bytes_billed"), F.lit(0)).alias("billed"))
    usd_numerator = f"billed * {int(USD_PER_TIB_BILLED * 4)}"
    return agg.select(
        "day", "origin", "queries",
        ratio_half_up("billed", str(GIB), 2).alias("gib_billed"),
        ratio_half_up(usd_numerator, str(TIB * 4), 4).alias("usd"),
    ).orderBy("day", "origin")


def cost_month_to_date(cost: DataFrame, budget_usd: float = 10.0) -> DataFrame:
    """Running monthly spend per day against a budget, flagged at half and at the full allowance.

    A day's spend is its query cost plus the monthly storage price spread
    evenly over the days of the month. The running sum is a window per month.
    """
    days_in_month = F.dayofmonth(F.last_day("cost_date"))
    usd = F.when(F.col("metric") == "estimated_monthly_cost", F.col("value") / days_in_month).otherwise(F.col("value"))
    daily = (cost.where(F.col("unit") == "usd").groupBy("cost_date").agg(F.sum(usd).alias("daily_usd")))
    w = (Window.partitionBy(F.trunc("cost_date", "month")).orderBy("cost_date")
         .rowsBetween(Window.unboundedPreceding, 0))
    mtd = daily.withColumn("month_to_date", F.sum("daily_usd").over(w))
    pct = F.col("month_to_date") / F.lit(float(budget_usd))
    return mtd.select("cost_date", "daily_usd", "month_to_date", pct.alias("pct"),
                      F.when(pct >= 1, F.lit("over")).when(pct >= 0.5, F.lit("half")).alias("alert"))


def cost_trends(cost: DataFrame) -> DataFrame:
    """Billed bytes per day and origin, active bytes per layer per day, and their USD."""
    value = F.col("value")
    return cost.groupBy("cost_date", "component").agg(
        F.max(F.when((F.col("category") == "query") & (F.col("metric") == "bytes_billed"), value))
        .alias("bytes_billed"),
        F.max(F.when((F.col("category") == "storage") & (F.col("metric") == "active_logical_bytes"), value))
        .alias("active_logical_bytes"),
        F.max(F.when(F.col("metric").isin("estimated_cost", "estimated_monthly_cost"), value)).alias("usd"),
    )


def top_costly_queries(jobs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most expensive finished queries per month, ties by job id."""
    done = finished_queries(jobs)
    per_job = Window.partitionBy("job_id").orderBy(F.col("total_bytes_billed").desc_nulls_last(),
                                                    F.col("creation_time").desc())
    one = done.withColumn("_rn", F.row_number().over(per_job)).where(F.col("_rn") == 1)
    month = F.trunc("creation_time", "month")
    ranked = Window.partitionBy("month").orderBy(F.col("total_bytes_billed").desc_nulls_last(), F.col("job_id"))
    top = (one.withColumn("month", month).withColumn("rank", F.row_number().over(ranked))
           .where(F.col("rank") <= k))
    return top.select("month", F.col("rank").cast("int").alias("rank"), "job_id", "user_email",
                      "total_bytes_billed", usd_for_billed("total_bytes_billed").alias("usd"), "query")


def failed_jobs_by_reason(jobs: DataFrame) -> DataFrame:
    """Distinct failed finished jobs per creation day, job type and error reason."""
    failed = jobs.where((F.col("state") == "DONE") & F.col("error_reason").isNotNull())
    return failed.groupBy(F.to_date("creation_time").alias("day"), "job_type", "error_reason").agg(
        F.count_distinct("job_id").alias("jobs"))


def storage_growth_by_table(inventory: DataFrame) -> DataFrame:
    """Bytes per table and inventory day, with the change since the table's previous inventory day."""
    keys = ["project_id", "table_schema", "table_name"]
    per_day = inventory.groupBy("inventory_date", *keys).agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("total_rows").alias("total_rows"),
        F.sum("total_logical_bytes").alias("logical_bytes"),
        F.coalesce(F.sum(F.when(F.col("storage_tier") == "LONG_TERM", F.col("total_logical_bytes"))), F.lit(0))
        .alias("long_term_bytes"),
        F.sum("total_billable_bytes").alias("billable_bytes"))
    w = Window.partitionBy(*keys).orderBy("inventory_date")
    return per_day.select(
        "inventory_date", *keys, "partitions",
        *[F.col(c).cast("long").alias(c) for c in ("total_rows", "logical_bytes", "long_term_bytes", "billable_bytes")],
        (F.col("logical_bytes") - F.lag("logical_bytes").over(w)).cast("long").alias("logical_delta"))


def storage_price_scenarios(inventory: DataFrame, prices: DataFrame, inventory_date,
                            growth: float = 1.0, monthly_reads: float = 0.0) -> DataFrame:
    """Reprice every table of one inventory day under each storage class.

    Classes whose name ends in ``PHYSICAL`` price billable (physical) bytes,
    the others logical bytes. Tables are summed before they meet the price list.
    """
    keys = ["project_id", "table_schema", "table_name"]
    tables = inventory.where(F.col("inventory_date") == F.lit(inventory_date)).groupBy(*keys).agg(
        F.sum("total_logical_bytes").alias("logical"), F.sum("total_billable_bytes").alias("physical"))
    priced = tables.crossJoin(prices.select("storage_class", "usd_per_gib_month", "retrieval_usd_per_gib"))
    basis = F.when(F.col("storage_class").endswith("PHYSICAL"), F.lit("physical")).otherwise(F.lit("logical"))
    bytes_ = F.when(basis == "physical", F.col("physical")).otherwise(F.col("logical"))
    gib = bytes_.cast("double") * F.lit(float(growth)) / F.lit(float(GIB))
    monthly = gib * F.col("usd_per_gib_month") + gib * F.lit(float(monthly_reads)) * F.col("retrieval_usd_per_gib")
    return priced.select(*keys, "storage_class", basis.alias("basis"), gib.alias("gib"), monthly.alias("monthly_usd"))


def table_query_usage(jobs: DataFrame, table_partitions: DataFrame, first=None, last=None) -> DataFrame:
    """How often each warehouse table is queried, by whom and at what cost, over an inclusive range of creation days.

    A finished query uses the tables that its text names as `` `project.schema.table` ``. Tables of the latest
    inventory are listed too if no query names them. A job that the log lists several times counts once, at its
    highest billed bytes, in full for each table it names.
    """
    table = ["project_id", "table_schema", "table_name"]
    done = filter_days(jobs.where("job_type = 'QUERY' AND state = 'DONE'")
                       .withColumn("created_on", F.to_date("creation_time")), "created_on", first, last)
    # Backticks pair up from the left, so quoted text is taken in turn and then tested for being a table's name.
    quoted = F.array_distinct(F.regexp_extract_all("query", F.lit("`([^`]*)`"), F.lit(1)))
    is_table = lambda name: name.rlike(r"^[^.\s`]+\.[^.\s`]+\.[^.\s`]+\z")
    named = (done.select("job_id", "user_email", "total_bytes_billed", "creation_time",
                         F.explode(F.filter(quoted, is_table)).alias("name"))
             .withColumn("parts", F.split("name", r"\."))
             .select("*", *[F.col("parts")[i].alias(c) for i, c in enumerate(table)])
             .withColumn("manual", origin_of("user_email") == "manual"))
    per_job = named.groupBy(*table, "job_id").agg(
        F.max("manual").alias("manual"), F.max("total_bytes_billed").alias("billed"), F.max("creation_time").alias("created"))
    used = per_job.groupBy(*table).agg(
        F.count(F.lit(1)).alias("queries"), F.count_if("manual").alias("manual_queries"),
        F.sum("billed").alias("bytes_billed"), F.max("created").alias("last_query"))
    people = (named.where("manual AND user_email IS NOT NULL").select(*table, "user_email").distinct()
              .groupBy(*table).agg(F.count(F.lit(1)).alias("users")))
    latest = table_partitions.agg(F.max("inventory_date")).first()[0]
    stored = (table_partitions.where(F.col("inventory_date") == F.lit(latest)).select(*table).distinct()
              .withColumn("stored", F.lit(True)))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return (used.join(people, table, "left").join(stored, table, "full")
            .select(*table, F.coalesce("stored", F.lit(False)).alias("stored"), number("queries"), number("manual_queries"),
                    number("users"), number("bytes_billed"), "last_query"))
