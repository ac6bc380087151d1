"""Crew share rebalancing.

A crew is (store, actual station, work date). Each step rewrites the share
of some roster rows from crew-level totals, reducing every result to five
decimals by truncation toward zero. Steps are done in integer units of
0.00001 (0.000001 inside the extra-support charge), so no step depends on
decimal division precision, and each step is one window over the crew.

Every operator takes the whole roster and returns it with new shares;
``scope`` (store_id, station_id, work_date) limits which crews change.
Rows outside the scope pass through unchanged.

For a chain of steps, ``prepare`` attaches the catalogue share and the
vacant total once and hash-partitions the roster by crew, so the later
windows (over the crew, or the crew and role) need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewpay.config import RULES, Rules
from crewpay.functions.columns import is_live, is_placeholder, share_units, units_to_share
from crewpay.operators.roster import CREW

CATALOGUE_KEY = ["store_id", "station_id", "role_id"]


def _crew() -> Window:
    return Window.partitionBy(*CREW)


def _crew_role() -> Window:
    return Window.partitionBy(*CREW, "role_id")


def _in_scope(roster: DataFrame, scope: DataFrame | None) -> DataFrame:
    if "_in_scope" in roster.columns:
        roster = roster.drop("_in_scope")
    if scope is None:
        return roster.withColumn("_in_scope", F.lit(True))
    crews = scope.select(*CREW).distinct().withColumn("_hit", F.lit(True))
    return (
        roster.join(crews.hint("merge"), CREW, "left")
        .withColumn("_in_scope", F.coalesce(F.col("_hit"), F.lit(False)))
        .drop("_hit")
    )


def _finish(roster: DataFrame, new_units: Column, keep: list[str]) -> DataFrame:
    """Write ``new_units`` (NULL means unchanged) back as the share."""
    out = roster.withColumn(
        "share",
        F.when(F.col("_in_scope") & F.col("_changed"), units_to_share(new_units)).otherwise(
            F.col("share")
        ),
    )
    return out.select(*keep)


def attach_catalogue(roster: DataFrame, role_shares: DataFrame) -> DataFrame:
    """Add ``catalogue_share`` of each row's (store, actual station, role)."""
    if "catalogue_share" in roster.columns:
        return roster
    cat = role_shares.dropDuplicates(CATALOGUE_KEY).select(
        *CATALOGUE_KEY, F.col("share").alias("catalogue_share")
    )
    return roster.join(cat, CATALOGUE_KEY, "left")


def station_staff_from_positions(positions: DataFrame, role_shares: DataFrame) -> DataFrame:
    """Stand-in for the station staffing table: each current position with a
    payee placed at every (store, station) the catalogue lists its role at."""
    current = positions.filter(
        is_live() & F.col("is_last") & F.col("payee_id").isNotNull()
    ).select("store_id", "role_id", "employee_id")
    stations = role_shares.select("store_id", "role_id", "station_id").distinct()
    return current.join(stations, ["store_id", "role_id"]).select(
        "store_id", "station_id", "role_id", "employee_id"
    ).distinct()


def vacant_roles(role_shares: DataFrame, station_staff: DataFrame) -> DataFrame:
    """Catalogue roles with a non-zero share and nobody staffed on them at
    that store and station."""
    staffed = station_staff.select(*CATALOGUE_KEY).distinct()
    return (
        role_shares.filter(F.col("share") != 0)
        .dropDuplicates(CATALOGUE_KEY)
        .join(staffed, CATALOGUE_KEY, "left_anti")
        .select(*CATALOGUE_KEY, "share")
    )


def attach_vacant(roster: DataFrame, vacant: DataFrame) -> DataFrame:
    """Add ``vacant_units``: the crew station's total vacant share."""
    if "vacant_units" in roster.columns:
        return roster
    per_station = vacant.groupBy("store_id", "station_id").agg(
        F.sum(share_units("share")).alias("vacant_units")
    )
    return roster.join(per_station, ["store_id", "station_id"], "left")


def prepare(
    roster: DataFrame,
    role_shares: DataFrame,
    vacant: DataFrame | None = None,
    scope: DataFrame | None = None,
) -> DataFrame:
    """Attach the per-row inputs of all steps and partition by crew once."""
    out = attach_catalogue(roster, role_shares)
    if vacant is not None:
        out = attach_vacant(out, vacant)
    out = _in_scope(out, scope)
    return out.repartition(*CREW)


def _flags(rules: Rules) -> dict[str, Column]:
    present = F.col("is_present") == F.lit(True)
    absent = F.col("is_present") == F.lit(False)
    active = F.col("status").isin(*rules.active_statuses)
    return {"present": present, "absent": absent, "active": active}


def _ensure_scope(roster: DataFrame, scope: DataFrame | None) -> DataFrame:
    if "_in_scope" in roster.columns and scope is None:
        return roster
    return _in_scope(roster, scope)


def reset_shares(
    roster: DataFrame,
    role_shares: DataFrame,
    scope: DataFrame | None = None,
    statuses: tuple[str, ...] | None = None,
) -> DataFrame:
    """Restore the catalogue share by store, actual station and actual role.
    Rows with no catalogue entry, or outside ``statuses``, keep theirs."""
    keep = roster.columns
    out = _ensure_scope(attach_catalogue(roster, role_shares), scope)
    hit = F.col("catalogue_share").isNotNull()
    if statuses is not None:
        hit = hit & F.col("status").isin(*statuses)
    out = out.withColumn(
        "share", F.when(F.col("_in_scope") & hit, F.col("catalogue_share")).otherwise(F.col("share"))
    )
    return out.select(*keep)


def redistribute_absent(roster: DataFrame, scope: DataFrame | None = None, rules: Rules = RULES) -> DataFrame:
    """Split real absentees' shares equally among the active present rows.

    Donors are active, absent, not placeholders and hold a non-zero share;
    they keep their share (normalisation zeroes it later). Each active
    present row becomes q5(share + q5(D / n)).
    """
    keep = roster.columns
    f = _flags(rules)
    donor = f["active"] & f["absent"] & ~is_placeholder() & (F.col("share") != 0)
    takes = f["active"] & f["present"]
    out = _ensure_scope(roster, scope)
    out = (
        out.withColumn("_d", F.sum(F.when(donor, share_units())).over(_crew()))
        .withColumn("_donors", F.count_if(donor).over(_crew()))
        .withColumn("_n", F.count_if(takes).over(_crew()))
        .withColumn("_changed", takes & (F.col("_donors") > 0) & (F.col("_n") > 0))
    )
    new_units = share_units() + F.expr("_d div nullif(_n, 0)")
    return _finish(out, new_units, keep)


def redistribute_vacant(
    roster: DataFrame,
    vacant: DataFrame,
    scope: DataFrame | None = None,
    rules: Rules = RULES,
) -> DataFrame:
    """Split the crew station's vacant catalogue shares V equally: each
    present row, any status, becomes q5(share + V / n), n counting active
    present rows."""
    keep = roster.columns
    f = _flags(rules)
    out = _ensure_scope(attach_vacant(roster, vacant), scope)
    out = out.withColumn("_n", F.count_if(f["active"] & f["present"]).over(_crew())).withColumn(
        "_changed", f["present"] & (F.col("vacant_units") > 0) & (F.col("_n") > 0)
    )
    new_units = F.expr("(share_units * _n + vacant_units) div nullif(_n, 0)")
    out = out.withColumn("share_units", share_units())
    return _finish(out, new_units, keep)


def _support_stats(roster: DataFrame, share_statuses: tuple[str, ...]) -> DataFrame:
    """Per row: k (duplicated roles in the crew), p (the duplicated role's
    share), whether p has 0, 1 or several distinct values, and m (present
    rows). All windows are over the crew or (crew, role), so a roster
    partitioned by crew needs no further shuffle."""
    present = F.col("is_present") == F.lit(True)
    supplies = present & F.col("status").isin(*share_statuses)
    dup_role = F.count_if(present).over(_crew_role()) >= 2
    # First role of the crew marks each duplicated role once, so k counts roles.
    first_of_role = F.row_number().over(_crew_role().orderBy("employee_id")) == 1
    out = (
        roster.withColumn("_dup", dup_role)
        .withColumn("_role_p", F.max(F.when(supplies, F.col("share"))).over(_crew_role()))
        .withColumn("_role_pmin", F.min(F.when(supplies, F.col("share"))).over(_crew_role()))
        .withColumn(
            "_role_np",
            F.when(F.col("_role_p").isNull(), 0).when(F.col("_role_p") == F.col("_role_pmin"), 1).otherwise(2),
        )
        .withColumn("_first", first_of_role)
        .withColumn("_k", F.count_if(F.col("_dup") & F.col("_first")).over(_crew()))
        .withColumn("_p", F.max(F.when(F.col("_dup"), F.col("_role_p"))).over(_crew()))
        .withColumn("_np", F.max(F.when(F.col("_dup"), F.col("_role_np"))).over(_crew()))
        .withColumn("_m", F.count_if(present).over(_crew()))
    )
    return out


def support_conflicts(
    roster: DataFrame,
    share_statuses: tuple[str, ...] = RULES.active_statuses,
) -> DataFrame:
    """Crews with one duplicated role whose present holders carry two or
    more different shares: the charge is ambiguous, so they are reported
    and left out of the adjusted roster."""
    stats = _support_stats(_ensure_scope(roster, None), share_statuses)
    return (
        stats.filter((F.col("_k") == 1) & (F.col("_np") >= 2) & F.col("_dup"))
        .groupBy(*CREW, "role_id")
        .agg(F.min("_role_pmin").alias("lowest_share"), F.max("_role_p").alias("highest_share"))
    )


def adjust_extra_support(
    roster: DataFrame,
    role_shares: DataFrame,
    scope: DataFrame | None = None,
    share_statuses: tuple[str, ...] = RULES.active_statuses,
    rules: Rules = RULES,
) -> DataFrame:
    """Charge extra support to the crew.

    With one duplicated role (two or more present holders, any status), its
    share p is charged once to everyone present: each present row becomes
    q5(share - q6(p / m)), m counting present rows; with no row supplying p
    the shares become NULL. With two duplicated roles every crew row takes
    its catalogue share. Otherwise nothing changes. Crews whose duplicated
    role has conflicting shares are dropped (see ``support_conflicts``).
    """
    keep = roster.columns
    out = _ensure_scope(attach_catalogue(roster, role_shares), scope)
    out = _support_stats(out, share_statuses)
    present = F.col("is_present") == F.lit(True)
    k = F.col("_k")
    conflict = F.col("_in_scope") & (k == 1) & (F.col("_np") >= 2)
    out = out.withColumn("_p6", (F.col("_p") * 1000000).cast("bigint")).withColumn(
        "_new6", share_units() * 10 - F.expr("_p6 div nullif(_m, 0)")
    )
    charged = units_to_share(F.expr("_new6 div 10"))
    share = (
        F.when(~F.col("_in_scope"), F.col("share"))
        .when((k == 1) & present, F.when(F.col("_p").isNull(), F.lit(None)).otherwise(charged))
        .when(k == 2, F.coalesce(F.col("catalogue_share"), F.col("share")))
        .otherwise(F.col("share"))
    )
    return out.filter(~conflict).withColumn("share", share.cast("decimal(10,5)")).select(*keep)


def normalize_shares(roster: DataFrame, scope: DataFrame | None = None, rules: Rules = RULES) -> DataFrame:
    """Move each crew's active present total S to 100 in equal additive
    steps: each such row becomes q5(share + (100 - S) / n). Then absent rows
    in statuses 0-4 get 0, also when nobody is present."""
    keep = roster.columns
    f = _flags(rules)
    takes = f["active"] & f["present"]
    out = _ensure_scope(roster, scope)
    out = (
        out.withColumn("share_units", share_units())
        .withColumn("_s", F.sum(F.when(takes, F.col("share_units"))).over(_crew()))
        .withColumn("_n", F.count_if(takes).over(_crew()))
    )
    stepped = units_to_share(F.expr("(share_units * _n + 10000000 - _s) div nullif(_n, 0)"))
    zeroed = f["absent"] & F.col("status").isin(*rules.zeroed_statuses)
    share = (
        F.when(~F.col("_in_scope"), F.col("share"))
        .when(takes & (F.col("_n") > 0), stepped)
        .when(zeroed, F.lit(0).cast("decimal(10,5)"))
        .otherwise(F.col("share"))
    )
    return out.withColumn("share", share).select(*keep)


def balance_undistributed(
    roster: DataFrame,
    role_shares: DataFrame,
    scope: DataFrame | None = None,
    rules: Rules = RULES,
) -> DataFrame:
    """Reset rows in undistributed statuses to their catalogue share, then
    move their crew total to 100 as in ``normalize_shares``, dividing by the
    number of undistributed rows; attendance and rest play no part and no
    row is zeroed."""
    keep = roster.columns
    undist = F.col("status").isin(*rules.undistributed_statuses)
    out = reset_shares(roster, role_shares, scope, statuses=rules.undistributed_statuses)
    out = _ensure_scope(out, scope)
    out = (
        out.withColumn("share_units", share_units())
        .withColumn("_s", F.sum(F.when(undist, F.col("share_units"))).over(_crew()))
        .withColumn("_n", F.count_if(undist).over(_crew()))
    )
    stepped = units_to_share(F.expr("(share_units * _n + 10000000 - _s) div nullif(_n, 0)"))
    share = F.when(F.col("_in_scope") & undist & (F.col("_n") > 0), stepped).otherwise(F.col("share"))
    return out.withColumn("share", share).select(*keep)


def rebalance_chain(
    roster: DataFrame,
    role_shares: DataFrame,
    vacant: DataFrame,
    scope: DataFrame | None = None,
    share_statuses: tuple[str, ...] = RULES.active_statuses,
    reset_first: bool = False,
    rules: Rules = RULES,
) -> DataFrame:
    """The share steps in their daily order: (catalogue reset,) absences,
    vacancies, extra support, normalisation. The roster is partitioned by
    crew once; every later step is a window on that partitioning."""
    keep = roster.columns
    r = prepare(roster, role_shares, vacant, scope)
    if reset_first:
        r = reset_shares(r, role_shares)
    r = redistribute_absent(r, rules=rules)
    r = redistribute_vacant(r, vacant, rules=rules)
    r = adjust_extra_support(r, role_shares, share_statuses=share_statuses, rules=rules)
    r = normalize_shares(r, rules=rules)
    return r.select(*keep)
