"""Order histories: how states change, arrive and get counted.

Everything groups by order or order state, so the work spreads over many small
groups. Where copies of an event exist they share every column, so per-group
sequences treat them as one event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.events import arrival_order, is_allowed_status, oldest_first, status_rank
from tidemark.functions.window import DateWindow, timestamp_literal
from tidemark.operators.dimensions import per_date
from tidemark.operators.versions import dedup_events, latest_order_state, valid_events
from tidemark.schemas import EVENTS, STATE_KEY, columns


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id: rows equal in event_id are copies."""
    return events.dropDuplicates(["event_id"])


def _seconds_between(start: str, end: str):
    micros = F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def order_lifecycle_durations(events: DataFrame) -> DataFrame:
    """Per order: first arrival of each status and whole seconds from pending to paid and canceled."""
    valid = valid_events(events)

    def first(status: str):
        return F.min(F.when(F.col("status") == status, F.col("ingested_at"))).alias(f"first_{status}_at")

    firsts = valid.groupBy("order_id").agg(first("pending"), first("paid"), first("canceled"))
    return firsts.select(
        "order_id",
        "first_pending_at",
        "first_paid_at",
        "first_canceled_at",
        _seconds_between("first_pending_at", "first_paid_at").alias("seconds_to_paid"),
        _seconds_between("first_pending_at", "first_canceled_at").alias("seconds_to_canceled"),
    )


def _distinct_valid_steps(events: DataFrame) -> DataFrame:
    """Valid events reduced to what a history needs, copies collapsed by a map-side distinct.

    However many copies of one event arrive, they shuffle as one row per map task, so
    the per-state window below sees each event once.
    """
    return valid_events(events).select("event_id", *STATE_KEY, "status", "ingested_at").distinct()


def _with_previous(valid: DataFrame) -> DataFrame:
    window = Window.partitionBy(*STATE_KEY).orderBy(*oldest_first())
    return valid.withColumn("previous_status", F.lag("status").over(window))


def status_transition_counts(events: DataFrame) -> DataFrame:
    """Per business date, adjacent status changes within each order state's history."""
    steps = _with_previous(_distinct_valid_steps(events))
    changes = steps.where(F.col("previous_status").isNotNull() & (F.col("previous_status") != F.col("status")))
    return changes.groupBy(
        "business_date", F.col("previous_status").alias("from_status"), F.col("status").alias("to_status")
    ).agg(F.count(F.lit(1)).alias("transitions"))


def status_regressions(events: DataFrame) -> DataFrame:
    """Order states whose status went backwards (paid then pending, reopened after cancel)."""
    window = Window.partitionBy(*STATE_KEY).orderBy(*oldest_first())
    ranked = (
        _distinct_valid_steps(events)
        .withColumn("rank", status_rank())
        .withColumn("previous_rank", F.lag("rank").over(window))
    )
    per_state = ranked.groupBy(*STATE_KEY).agg(
        F.count_if(F.col("rank") < F.col("previous_rank")).cast("int").alias("regressions"),
        F.max_by("status", arrival_order()).alias("final_status"),
    )
    return per_state.where(F.col("regressions") > 0)


def repriced_orders(events: DataFrame) -> DataFrame:
    """Order states whose amount changed under the same status; only the newest amount counts."""
    valid = valid_events(events)
    per_status = valid.groupBy("order_id", "customer_id", "business_date", "status").agg(
        F.count_distinct("amount").cast("int").alias("n_amounts"),
        F.min_by("amount", arrival_order()).alias("first_amount"),
        F.max_by("amount", arrival_order()).alias("last_amount"),
    )
    return per_status.where(F.col("n_amounts") > 1).withColumn(
        "change", (F.col("last_amount") - F.col("first_amount")).cast("decimal(13,2)")
    )


def arrival_order_conflicts(events: DataFrame) -> DataFrame:
    """Order states whose ids disagree with arrival order, or with two events at one instant.

    Ties are counted from per-instant group sizes (k events at one instant make
    k(k-1)/2 pairs), a partial-aggregated group-by. Inversions are counted by sorting,
    without comparing pairs (``_id_inversions``).
    """
    distinct = events.select("event_id", *STATE_KEY, "ingested_at").dropDuplicates(["event_id"])
    per_instant = distinct.groupBy(*STATE_KEY, "ingested_at").agg(F.count(F.lit(1)).alias("k"))
    ties = per_instant.groupBy(*STATE_KEY).agg(F.sum(F.col("k") * (F.col("k") - 1) / 2).cast("int").alias("arrival_ties"))
    joined = ties.join(_id_inversions(distinct), list(STATE_KEY), "left")
    return joined.select(
        *STATE_KEY,
        F.coalesce("id_inversions", F.lit(0)).cast("int").alias("id_inversions"),
        "arrival_ties",
    ).where((F.col("id_inversions") > 0) | (F.col("arrival_ties") > 0))


def _id_inversions(distinct: DataFrame) -> DataFrame:
    """Per order state with any, the pairs in which the higher id has the strictly earlier arrival.

    Only states where an id falls from one arrival to the next have such pairs. Their
    events are numbered by id. Two numbers first differ at one binary digit, below equal
    leading digits, so each pair is counted once: at that digit, among the events with
    those leading digits, as a 0 that arrives after a 1. A state of n events gives
    n log n rows.
    """
    state = Window.partitionBy(*STATE_KEY)
    falls = F.col("event_id") < F.lag("event_id").over(state.orderBy("ingested_at", "event_id"))
    numbered = distinct.withColumns({"falls": falls, "number": F.row_number().over(state.orderBy("event_id")) - 1})
    suspects = numbered.withColumns({"any": F.max("falls").over(state), "last": F.max("number").over(state)}).where("any")
    digits = suspects.select(
        *STATE_KEY, "ingested_at", "number", F.explode(F.sequence(F.lit(0), F.length(F.bin("last")) - 1)).alias("digit")
    ).selectExpr(*STATE_KEY, "ingested_at", "digit", "shiftright(number, digit + 1) AS leading", "shiftright(number, digit) & 1 AS bit")
    # at one instant zeros come first, so that ties are not counted
    so_far = Window.partitionBy(*STATE_KEY, "digit", "leading").orderBy("ingested_at", "bit")
    ones = F.sum("bit").over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return digits.withColumn("ones", ones).where("bit = 0").groupBy(*STATE_KEY).agg(F.sum("ones").alias("id_inversions"))


def orders_split_across_keys(events: DataFrame) -> DataFrame:
    """Orders delivered under more than one business date or customer."""
    dates = events.select("order_id", "business_date").distinct().groupBy("order_id").agg(
        F.count("business_date").cast("int").alias("n_dates"),
        F.min("business_date").alias("first_date"),
        F.max("business_date").alias("last_date"),
    )
    customers = events.select("order_id", "customer_id").distinct().groupBy("order_id").agg(
        F.count("customer_id").cast("int").alias("n_customers")
    )
    joined = dates.join(customers, "order_id")
    return joined.where((F.col("n_dates") > 1) | (F.col("n_customers") > 1)).select(
        "order_id", "n_dates", "n_customers", "first_date", "last_date"
    )


def late_arrival_profile(events: DataFrame) -> DataFrame:
    """Per business date, how many days after it its distinct events arrived."""
    delay = F.datediff(F.to_date("ingested_at"), F.col("business_date"))
    distinct = distinct_events(events.select("event_id", "business_date", "ingested_at")).withColumn("delay", delay)
    return distinct.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("delay") < 0).alias("early"),
        F.count_if(F.col("delay") == 0).alias("same_day"),
        F.count_if(F.col("delay") == 1).alias("late_1"),
        F.count_if(F.col("delay").between(2, 7)).alias("late_2_7"),
        F.count_if(F.col("delay") >= 8).alias("late_8_plus"),
        F.max("delay").cast("int").alias("max_delay"),
    )


def source_file_lineage(events: DataFrame) -> DataFrame:
    """Per delivering file: rows, distinct events, exact re-deliveries and survivors of deduplication."""
    per_event = events.groupBy("source_file", "event_id").agg(F.count(F.lit(1)).alias("copies_seen"))
    survivors = dedup_events(events).groupBy("source_file").agg(F.count(F.lit(1)).alias("surviving"))
    per_file = per_event.groupBy("source_file").agg(
        F.sum("copies_seen").alias("rows"), F.count(F.lit(1)).alias("distinct_events")
    )
    joined = per_file.join(survivors, per_file["source_file"].eqNullSafe(survivors["source_file"]), "left").select(
        per_file["source_file"], "rows", "distinct_events", "surviving"
    )
    return joined.select(
        "source_file",
        F.col("rows").cast("bigint"),
        F.col("distinct_events").cast("bigint"),
        (F.col("rows") - F.col("distinct_events")).cast("bigint").alias("copies"),
        F.coalesce("surviving", F.lit(0)).cast("bigint").alias("surviving"),
    )


def status_variants_report(events: DataFrame) -> DataFrame:
    """Every distinct raw status text with its row count and whether the refined layer accepts it."""
    return events.groupBy("status").agg(F.count(F.lit(1)).alias("rows")).withColumn("is_allowed", is_allowed_status())


def stale_refined_dates(events: DataFrame, refined: DataFrame) -> DataFrame:
    """Dates whose stored refined rows predate valid raw events that arrived later."""
    refreshed = refined.groupBy("business_date").agg(F.max("processing_ts").alias("last_refreshed_at"))
    valid = valid_events(events).select("event_id", "business_date", "ingested_at")
    joined = valid.join(per_date(refreshed), "business_date", "left")
    late = joined.where(F.col("last_refreshed_at").isNull() | (F.col("ingested_at") > F.col("last_refreshed_at")))
    return late.groupBy("business_date", "last_refreshed_at").agg(
        F.count_distinct("event_id").alias("late_events"),
        F.min("ingested_at").alias("first_late_arrival"),
    )


def point_in_time_states(events: DataFrame, window: DateWindow, known_at) -> DataFrame:
    """Latest valid states in the window among events that had arrived by ``known_at``."""
    known = events.where(window.contains() & (F.col("ingested_at") <= timestamp_literal(known_at)))
    return latest_order_state(known)


def missed_events(events: DataFrame, last_covering: DataFrame) -> DataFrame:
    """Valid events that arrived after the last refresh covering their date (or with none)."""
    valid = valid_events(events).select("event_id", "business_date", "ingested_at")
    joined = valid.join(per_date(last_covering), "business_date", "left")
    missed = joined.where(F.col("last_covering_run_at").isNull() | (F.col("ingested_at") > F.col("last_covering_run_at")))
    # only missed events are shuffled to drop their copies
    return missed.select("event_id", "business_date", "ingested_at", "last_covering_run_at").dropDuplicates(["event_id"])


def state_history(events: DataFrame) -> DataFrame:
    """Every status and amount an order state went through, with when each was valid.

    Neighbouring events with equal status and amount are one version; a status that
    returns starts a new one. One order state's events are sorted in one task.
    """
    order = Window.partitionBy(*STATE_KEY).orderBy(*oldest_first())
    before = F.lag(F.struct("status", "amount")).over(order)
    changed = (~before.eqNullSafe(F.struct("status", "amount"))).cast("int")
    versions = distinct_events(valid_events(events).select(*columns(EVENTS))).withColumn("changed", changed)
    numbered = versions.withColumn("version", F.sum("changed").over(order).cast("int"))
    spans = numbered.groupBy(*STATE_KEY, "version", "status", "amount").agg(
        F.min("ingested_at").alias("valid_from"), F.count(F.lit(1)).alias("events")
    )
    following = F.lead("valid_from").over(Window.partitionBy(*STATE_KEY).orderBy("version"))
    return spans.select(*STATE_KEY, "version", "status", "amount", "valid_from", following.alias("valid_to"), "events")
