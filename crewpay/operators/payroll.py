"""Payroll extracts from the host's deposits.

Deposits are payouts per position, week period, run and earning code. Only
the latest run of each period counts. Three extracts are built from them:
the load (lines summed per employee, store, station and code), the
cancellation (distinct employee, code and date) and the no-plan extract
(unsummed lines of employees whose position has no incentive plan).

One rule table drives the load: every code maps to how its amount and its
second parameter are taken (value, units or swapped), so one pass over the
eligible deposits yields the lines of all codes. Money is reduced to two
decimals by truncation toward zero before the distinct-then-sum.

Per-period facts (latest run, period dates, row counts) are small tables
with one row per period: the calendar does not grow with the data, so
they are broadcast.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewpay.config import OPEN_DATE, RULES, WEEK_PERIOD, Rules, Span
from crewpay.functions.columns import MONEY_TYPE, half_up2, is_live, pad_short_store, period_code, q2

DEPOSIT_COLUMNS = [
    "deposit_id",
    "position_id",
    "period_id",
    "run_id",
    "code",
    "earning_group",
    "value",
    "units",
    "new_hire",
    "eligibility",
]
ELIGIBLE_COLUMNS = [
    "deposit_id",
    "period_id",
    "run_id",
    "sent_on",
    "position_id",
    "employee_id",
    "store_code",
    "station_id",
    "code",
    "earning_group",
    "value",
    "units",
    "new_hire",
    "eligibility",
]
LINE_KEYS = ["period_id", "sent_on", "employee_id", "store_code", "station_id", "code"]
LINE_COLUMNS = LINE_KEYS + ["amount", "param_num2", "batch_label"]

# Payroll rules by earning code: which deposit measure becomes the amount and
# which the second parameter, and whether only positive values are sent.
AMOUNT_RULE = "amount"
UNIT_RULE = "amount_and_units"
SWAPPED_RULE = "swapped"


def rule_of(code: Column, rules: Rules = RULES) -> Column:
    return (
        F.when(code.isin(*rules.amount_codes), AMOUNT_RULE)
        .when(code.isin(*rules.unit_codes), UNIT_RULE)
        .when(code.isin(*rules.swapped_codes), SWAPPED_RULE)
    )


def latest_runs(deposits: DataFrame) -> DataFrame:
    """(period_id, latest_run_id): one row per period."""
    return deposits.groupBy("period_id").agg(F.max("run_id").alias("latest_run_id"))


def latest_run_deposits(deposits: DataFrame) -> DataFrame:
    """Deposits of each period's highest run id, whichever run asks."""
    latest = latest_runs(deposits).withColumnRenamed("latest_run_id", "run_id")
    # One row per period: the calendar bounds it, so it is broadcast.
    return deposits.join(F.broadcast(latest), ["period_id", "run_id"], "left_semi")


def run_texts(runs: DataFrame) -> DataFrame:
    """``(period_id, email, code_texts)`` of each period's latest run: the live
    address of its user, and the live versions of the codes it used. One row per
    period."""
    last = runs.groupBy("period_id").agg(F.max_by(F.struct("user_emails", "codes"), "run_id").alias("run"))
    live = F.filter("run.user_emails", lambda v: (v["removed_date"] == F.lit(OPEN_DATE)) & v["email"].isNotNull())
    return last.select(
        "period_id",
        F.array_min(F.transform(live, lambda v: v["email"])).alias("email"),
        F.filter("run.codes", lambda v: v["removed_date"] == F.lit(OPEN_DATE)).alias("code_texts"),
    )


def code_text(code: Column, code_texts: Column) -> Column:
    """A code's description among ``code_texts``, or the code itself."""
    own = F.filter(code_texts, lambda v: (v["code"] == code) & v["description"].isNotNull())
    return F.coalesce(F.array_min(F.transform(own, lambda v: v["description"])), code)


def live_periods(periods: DataFrame) -> DataFrame:
    """Live periods with their start date and zero-padded period code."""
    return periods.filter(is_live()).select(
        "period_id",
        F.col("start_date").alias("sent_on"),
        period_code("name").alias("period_code"),
    )


def positions_in_force(positions: DataFrame) -> DataFrame:
    return positions.filter(is_live()).select(
        "position_id", "employee_id", "store_code", "store_id", "role_id", "start_date", "end_date"
    )


def eligible_deposits(
    deposits: DataFrame,
    positions: DataFrame,
    periods: DataFrame,
    role_shares: DataFrame,
    rules: Rules = RULES,
) -> DataFrame:
    """Latest-run commission deposits joined to the live position version in
    force on the period's start, and to every station the catalogue lists
    the version's role at. Also carries ``period_code``."""
    deps = latest_run_deposits(deposits).filter(F.col("earning_group").isin(*rules.earning_groups))
    dated = deps.join(F.broadcast(live_periods(periods)), "period_id")
    pos = positions_in_force(positions)
    stations = role_shares.select("store_id", "role_id", "station_id").distinct()
    j = (
        dated.join(pos, "position_id")
        .filter((F.col("start_date") <= F.col("sent_on")) & (F.col("sent_on") < F.col("end_date")))
        .join(stations, ["store_id", "role_id"])
    )
    return j.select(*ELIGIBLE_COLUMNS, "period_code")


def _batch_label(store: Column) -> Column:
    return F.concat(
        F.lit("COM-"),
        pad_short_store(store),
        F.lit("-"),
        F.col("period_code"),
        F.lit("-"),
        F.col("station_id").cast("string"),
        F.lit("-"),
        F.date_format("sent_on", "dd/MM/yyyy"),
    )


def payroll_items(eligible: DataFrame, rules: Rules = RULES) -> DataFrame:
    """The measures each eligible deposit contributes under its code's
    rule: (item_amount, item_param), both reduced to cents as the rules say. For amount
    codes the second item is 0, so equal amounts collapse even when their
    units differ; swapped codes send units as the amount, positive values
    only."""
    rule = rule_of(F.col("code"), rules)
    reduced = half_up2 if rules.half_up else q2
    qv, qu = reduced("value"), reduced("units")
    zero = F.lit(0).cast(MONEY_TYPE)
    return (
        eligible.withColumn("_rule", rule)
        .filter(F.col("_rule").isNotNull())
        .filter((F.col("_rule") != SWAPPED_RULE) | (F.col("value") > 0))
        .withColumn(
            "item_amount", F.when(F.col("_rule") == SWAPPED_RULE, qu).otherwise(qv)
        )
        .withColumn(
            "item_param",
            F.when(F.col("_rule") == AMOUNT_RULE, zero)
            .when(F.col("_rule") == UNIT_RULE, qu)
            .otherwise(qv),
        )
        .withColumn("store_code", F.trim("store_code"))
    )


def sum_distinct_items(items: DataFrame) -> DataFrame:
    """Payroll lines: per (period, employee, store, station, code), the sums
    of the distinct (amount, parameter) items.

    Two grouped aggregates: the de-duplication is partitioned by the line
    key and the items together, so one employee's many deposits spread
    over tasks; the sum then combines partial sums map-side."""
    keys = LINE_KEYS + ["period_code"]
    distinct_items = items.select(*keys, "item_amount", "item_param").distinct()
    return (
        distinct_items.groupBy(*keys)
        .agg(
            F.sum("item_amount").cast(MONEY_TYPE).alias("amount"),
            F.sum("item_param").cast(MONEY_TYPE).alias("param_num2"),
        )
        .withColumn("batch_label", _batch_label(F.col("store_code")))
    )


def rounding_impact(eligible: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Payroll lines as truncated and as rounded half up. Both are reduced before
    equal items collapse, so a line can differ by more than a cent. Each deposit is
    read once and carries its items of both modes."""
    items = ["item_amount", "item_param"]
    both = eligible
    for half_up in (False, True):
        both = payroll_items(both, replace(rules, half_up=half_up)).withColumn(
            f"_{half_up}", F.struct(F.lit(half_up).alias("half_up"), *items)
        )
    item = both.select(*LINE_KEYS, F.explode(F.array("_False", "_True")).alias("item")).select(*LINE_KEYS, "item.*")

    def total(name: str, half_up: bool) -> Column:
        return F.sum(F.when(F.col("half_up") == half_up, F.col(name))).cast(MONEY_TYPE)

    return item.distinct().groupBy(*LINE_KEYS).agg(
        total("item_amount", False).alias("amount"),
        total("item_param", False).alias("param_num2"),
        total("item_amount", True).alias("amount_half_up"),
        total("item_param", True).alias("param_num2_half_up"),
    )


def eligible_by_flag(eligible: DataFrame) -> DataFrame:
    """Deposits passing the eligibility test (a NULL flag fails)."""
    return eligible.filter(F.col("eligibility") >= 1)


def new_hire_positions(deposits: DataFrame) -> DataFrame:
    """(position, period) with a latest-run deposit flagged as a new hire
    not yet eligible."""
    return (
        latest_run_deposits(deposits)
        .filter((F.col("eligibility") == 0) & (F.col("new_hire") == 1))
        .select("position_id", "period_id")
        .distinct()
    )


def payroll_lines(eligible: DataFrame, codes: tuple[str, ...] | None = None, rules: Rules = RULES) -> DataFrame:
    """Load lines of the given codes (all payroll codes by default) from
    already-filtered eligible deposits."""
    src = eligible if codes is None else eligible.filter(F.col("code").isin(*codes))
    return sum_distinct_items(payroll_items(src, rules))


def deposit_outcomes(
    deposits: DataFrame, positions: DataFrame, periods: DataFrame, role_shares: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Every deposit with ``outcome``: ``paid``, or the first reason why no payroll
    line counts it. Equal items of a line are paid once, by the deposit with the
    lowest id; the others are a ``repeat`` of it, unless they pay another line."""
    eligible = eligible_deposits(deposits, positions, periods, role_shares, rules)
    items = payroll_items(eligible_by_flag(eligible), rules)
    payers = items.groupBy(*LINE_KEYS, "item_amount", "item_param").agg(F.min("deposit_id").alias("deposit_id"))
    payers = payers.select("deposit_id", F.lit(True).alias("_paid")).distinct()

    live = live_periods(periods).select("period_id", "sent_on")
    stations = role_shares.select("store_id", "role_id", F.lit(True).alias("_listed")).distinct()
    held = (
        deposits.select("position_id", "period_id").distinct()
        .join(F.broadcast(live), "period_id")
        .join(positions_in_force(positions), "position_id")
        .filter((F.col("start_date") <= F.col("sent_on")) & (F.col("sent_on") < F.col("end_date")))
        .join(stations, ["store_id", "role_id"], "left")
        .groupBy("position_id", "period_id")
        .agg(F.count("_listed").alias("_stations"))
    )
    # One row per period: the calendar bounds both, so they are broadcast.
    placed = (
        deposits.join(F.broadcast(latest_runs(deposits)), "period_id", "left")
        .join(F.broadcast(live), "period_id", "left")
        .join(held, ["position_id", "period_id"], "left")
        .join(payers, "deposit_id", "left")
    )
    checks = {
        "superseded": F.col("run_id") == F.col("latest_run_id"),
        "code": F.col("code").isin(*rules.payroll_codes),
        "group": F.col("earning_group").isin(*rules.earning_groups),
        "period": F.col("sent_on").isNotNull(),
        "position": F.col("_stations").isNotNull(),
        "station": F.col("_stations") > 0,
        "eligibility": F.col("eligibility") >= 1,
        "value": ~F.col("code").isin(*rules.swapped_codes) | (F.col("value") > 0),
        "repeat": F.col("_paid"),
    }
    failed = [F.when(~F.coalesce(passed, F.lit(False)), reason) for reason, passed in checks.items()]
    return placed.select(*deposits.columns, F.coalesce(*failed, F.lit("paid")).alias("outcome"))


def superseded_deposits(deposits: DataFrame) -> DataFrame:
    """The deposits of all runs but each period's latest."""
    latest = latest_runs(deposits).withColumnRenamed("latest_run_id", "run_id")
    return deposits.join(F.broadcast(latest), ["period_id", "run_id"], "left_anti")


def line_corrections(old: DataFrame, new: DataFrame) -> DataFrame:
    """What turns the ``old`` payroll lines into the ``new`` ones: lines to ``add``,
    to ``cancel``, and to ``change`` because their amounts differ."""
    key = ["period_id", "employee_id", "store_code", "station_id", "code"]
    sides = [
        lines.select(
            *key,
            F.col("amount").alias(f"{side}_amount"),
            F.col("param_num2").alias(f"{side}_param_num2"),
            F.lit(True).alias(f"_{side}"),
        )
        for side, lines in (("old", old), ("new", new))
    ]
    same = F.col("old_amount").eqNullSafe(F.col("new_amount")) & F.col("old_param_num2").eqNullSafe(
        F.col("new_param_num2")
    )
    action = F.when(F.col("_old").isNull(), "add").when(F.col("_new").isNull(), "cancel").when(~same, "change")
    return (
        sides[0].join(sides[1], key, "full")
        .withColumn("action", action)
        .filter(F.col("action").isNotNull())
        .select(*key, "action", "old_amount", "new_amount", "old_param_num2", "new_param_num2")
    )


def undistributed_lines(eligible: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Lines of the undistributed-sales code with value above 1: swapped,
    distinct and not summed, with no eligibility test."""
    src = eligible.filter((F.col("code") == rules.undistributed_code) & (F.col("value") > 1))
    return (
        src.select(
            "period_id",
            "sent_on",
            "employee_id",
            F.trim("store_code").alias("store_code"),
            "station_id",
            "code",
            q2("units").alias("amount"),
            q2("value").alias("param_num2"),
            "period_code",
        )
        .distinct()
        .withColumn("batch_label", _batch_label(F.col("store_code")))
    )


# --- cancellation ----------------------------------------------------------


def cancellation_lines(
    deposits: DataFrame, positions: DataFrame, periods: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Distinct (period, employee, code) of each live week's latest-run
    commission deposits in the payroll codes, with the period's row count.
    No eligibility or value test applies."""
    weeks = periods.filter((F.col("period_type") == WEEK_PERIOD) & is_live()).select(
        "period_id", F.col("start_date").alias("sent_on")
    )
    deps = (
        latest_run_deposits(deposits)
        .filter(F.col("earning_group").isin(*rules.earning_groups) & F.col("code").isin(*rules.payroll_codes))
        .join(F.broadcast(weeks), "period_id")
    )
    pos = positions.filter(is_live()).select("position_id", "employee_id", "start_date", "end_date")
    lines = (
        deps.join(pos, "position_id")
        .filter((F.col("start_date") <= F.col("sent_on")) & (F.col("sent_on") < F.col("end_date")))
        .select("period_id", "employee_id", "code", "sent_on")
        .distinct()
    )
    # Counted per period with a partial aggregate, then broadcast back: one
    # row per period, never a whole period in one task.
    counts = lines.groupBy("period_id").agg(F.count(F.lit(1)).cast("int").alias("row_count"))
    return lines.join(F.broadcast(counts), "period_id")


# --- no-plan extract -------------------------------------------------------


def positions_without_plan(positions: DataFrame) -> DataFrame:
    """Current positions whose title carries no incentive plan; a title with
    no plan row at all is not one of them."""
    return (
        positions.filter(is_live() & F.col("is_last") & F.col("plan_id").isNull())
        .select("position_id", "employee_id", "title_id")
        .distinct()
    )


def week_windows(periods: DataFrame, span: Span) -> DataFrame:
    """(week_period_id, period_id) for each live week starting in the span
    and every live period starting between the week's start and end date,
    both inclusive (eight days for a full week)."""
    weeks = periods.filter(
        (F.col("period_type") == WEEK_PERIOD)
        & is_live()
        & F.col("start_date").between(F.lit(span.start), F.lit(span.end))
    ).select(
        F.col("period_id").alias("week_period_id"),
        F.explode(F.sequence("start_date", "end_date")).alias("_day"),
    )
    live = periods.filter(is_live()).select("period_id", F.col("start_date").alias("_day"))
    return weeks.join(live, "_day").select("week_period_id", "period_id").distinct()


def last_deposits_in_week(
    deposits: DataFrame, positions: DataFrame, periods: DataFrame, span: Span
) -> DataFrame:
    """For each unplanned position and week, all its deposits (any run and
    code) of its highest period within the week's window; ties all stay."""
    unplanned = positions_without_plan(positions).select("position_id").distinct()
    windows = week_windows(periods, span)
    cand = (
        deposits.join(unplanned, "position_id", "left_semi")
        # Weeks x periods of the calendar: bounded, so broadcast.
        .join(F.broadcast(windows), "period_id")
    )
    # The top period per (position, week) as a partial aggregate joined
    # back, so a position with many deposits is not held in one task.
    top = cand.groupBy("position_id", "week_period_id").agg(F.max("period_id").alias("period_id"))
    return cand.join(top, ["position_id", "week_period_id", "period_id"], "left_semi").select(
        "week_period_id", "deposit_id", "position_id", "period_id", "run_id", "code", "value", "units"
    )


def no_plan_lines(
    deposits: DataFrame, positions: DataFrame, periods: DataFrame, span: Span, rules: Rules = RULES
) -> DataFrame:
    """Unsummed lines for unplanned positions: one per distinct (week,
    employee, code, value, units) on unreduced values, then truncated to
    cents. Units are sent as they are (no swap); amount codes send 0."""
    last = last_deposits_in_week(deposits, positions, periods, span).filter(
        F.col("code").isin(*rules.payroll_codes)
    )
    people = positions_without_plan(positions).select("position_id", "employee_id").distinct()
    rows = last.join(people, "position_id").select(
        "week_period_id", "employee_id", "code", "value", "units"
    ).distinct()
    return rows.select(
        "week_period_id",
        "employee_id",
        "code",
        q2("value").alias("amount"),
        F.when(F.col("code").isin(*rules.amount_codes), F.lit(0).cast("decimal(6,2)"))
        .otherwise(q2("units", 6))
        .alias("param_num2"),
        F.lit(1).alias("station_id"),
    )


# --- extract files and ledger -------------------------------------------------


def next_export_id(ledger: DataFrame | None) -> Column:
    """The next export id (largest + 1, or 1 for an empty ledger), as a
    scalar subquery over the ledger."""
    if ledger is None:
        return F.lit(1).cast("bigint")
    return ledger.agg((F.coalesce(F.max("export_id"), F.lit(0)) + 1).cast("bigint")).scalar()
