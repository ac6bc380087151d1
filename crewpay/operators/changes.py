"""Change feeds: production-control history and station staffing.

Production-control rows change by inserts and updates, delivered as an
ordered change table (``seq``) with the row's ``before`` and ``after``
images. The history keeps one version per change: an insert opens a
version; an update first closes every open version of the *old* key, then
opens one for the new image, so a key change closes the old key and an
update that changes nothing still opens a new version.

The close time of a version is the change time of the first later update
whose old key equals the version's key. It is found with a running (not a
look-ahead) window over open and close events in descending ``seq``
order, per key and block of sequence numbers, so a key with many changes
is split over several tasks and each is one linear pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewpay.config import INSERT_OP, RULES, UPDATE_OP, Rules

CONTROL_KEY = ["company_id", "store_id", "station_id", "production_date"]
CONTROL_FIELDS = CONTROL_KEY + [
    "status",
    "created_date",
    "modified_date",
    "created_by",
    "modified_by",
]
HISTORY_COLUMNS = ["seq"] + CONTROL_FIELDS + ["opened_at", "closed_at", "action"]


def _action(rules: Rules) -> F.Column:
    return F.when(F.col("op") == INSERT_OP, rules.created_action).when(F.col("op") == UPDATE_OP, rules.updated_action)


def history_from_inserts(changes: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Versions opened by inserts alone; nothing is closed."""
    return changes.filter(F.col("op") == INSERT_OP).select(
        "seq",
        *[F.col(f"after.{c}").alias(c) for c in CONTROL_FIELDS],
        F.col("changed_at").cast("timestamp_ntz").alias("opened_at"),
        F.lit(None).cast("timestamp_ntz").alias("closed_at"),
        F.lit(rules.created_action).alias("action"),
    )


def history_from_changes(changes: DataFrame, rules: Rules = RULES, block_size: int = 1 << 20) -> DataFrame:
    """Type-2 history of the whole change feed, applied in ``seq`` order.

    Events are windowed per (key, block of ``block_size`` sequence
    numbers), and closes are carried across blocks through a small table
    with one row per (key, block)."""
    # A key with a NULL part equals nothing, so such updates close nothing.
    closes = F.col("op") == UPDATE_OP
    for c in CONTROL_KEY:
        closes = closes & F.col(f"before.{c}").isNotNull()
    # Every change opens a version of its new key (kind 1), and an update also closes
    # those of its old key (kind 0): both come from one read of the changes.
    kinds = F.when(closes, F.array(F.lit(1), F.lit(0))).otherwise(F.array(F.lit(1)))
    is_open = F.col("_kind") == 1
    row = F.struct(
        *[F.col(f"after.{c}").alias(c) for c in CONTROL_FIELDS],
        F.col("changed_at").cast("timestamp_ntz").alias("opened_at"),
        _action(rules).alias("action"),
    )
    events = (
        changes.filter(F.col("op").isin(INSERT_OP, UPDATE_OP))
        .withColumn("_kind", F.explode(kinds))
        .select(
            *[F.when(is_open, F.col(f"after.{c}")).otherwise(F.col(f"before.{c}")).alias(c) for c in CONTROL_KEY],
            "seq",
            "_kind",
            F.when(~is_open, F.col("changed_at").cast("timestamp_ntz")).alias("_close_at"),
            F.when(is_open, row).alias("_row"),
            F.floor(F.col("seq") / F.lit(block_size)).alias("_block"),
        )
    )
    # Within a (key, seq block): in descending order, the rows before an
    # open are the later changes of its key in the block, and the nearest
    # one that closes is the last non-NULL close seen.
    in_block = (
        Window.partitionBy(*CONTROL_KEY, "_block")
        .orderBy(F.col("seq").desc(), F.col("_kind").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = events.withColumn("_local_close", F.last("_close_at", ignorenulls=True).over(in_block)).filter(
        F.col("_kind") == 1
    )
    # Opens with no close later in their block take the first close of the
    # nearest later block: one row per (key, block), so even a key with a
    # large share of all changes is split over its blocks.
    blocks = events.groupBy(*CONTROL_KEY, "_block").agg(
        F.min(F.when(F.col("_kind") == 0, F.struct("seq", "_close_at")))["_close_at"].alias("_first_close")
    )
    later = Window.partitionBy(*CONTROL_KEY).orderBy(F.col("_block").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = blocks.select(
        *CONTROL_KEY, "_block", F.last("_first_close", ignorenulls=True).over(later).alias("_later_close")
    )
    key_eq = [local[c].eqNullSafe(carried[c]) for c in CONTROL_KEY] + [local["_block"] == carried["_block"]]
    return local.join(carried, key_eq, "left").select(
        local["seq"],
        *[local["_row"][c].alias(c) for c in CONTROL_FIELDS],
        local["_row"]["opened_at"].alias("opened_at"),
        F.coalesce(local["_local_close"], carried["_later_close"]).alias("closed_at"),
        local["_row"]["action"].alias("action"),
    )


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Each ``seq`` once: a change replayed by the feed is applied once."""
    return changes.dropDuplicates(["seq"])


# --- station staffing ---------------------------------------------------------

STAFF_COLUMNS = ["store_id", "employee_id", "station_id", "role_id", "updated_on"]


def sync_station_staff(
    station_staff: DataFrame | None,
    employee_feed: DataFrame,
    role_stations: DataFrame,
    today: dt.date,
) -> DataFrame:
    """The station staffing table after applying an employee feed.

    ``employee_feed`` holds (seq, employee_id, store_id, role_id, payee_id).
    For each (store, employee) of the feed the latest row by ``seq`` wins,
    placed at every station its role has at that store. A NULL payee in any
    feed row of that store and employee removes the mapping for good. Keys
    the feed does not touch are kept, so a move to another store leaves the
    old row.
    """
    per_key = employee_feed.groupBy("store_id", "employee_id").agg(
        F.max_by("role_id", "seq").alias("role_id"),
        F.bool_or(F.col("payee_id").isNull()).alias("_no_payee"),
    )
    fresh = (
        per_key.filter(~F.col("_no_payee"))
        .join(role_stations.select("store_id", "role_id", "station_id").distinct(), ["store_id", "role_id"])
        .select("store_id", "employee_id", "station_id", "role_id", F.lit(today).alias("updated_on"))
    )
    if station_staff is None:
        return fresh
    touched = per_key.select("store_id", "employee_id")
    kept = station_staff.join(touched, ["store_id", "employee_id"], "left_anti").select(*STAFF_COLUMNS)
    return kept.unionByName(fresh)
