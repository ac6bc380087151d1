"""Calendar and dimension resolution.

Versioned dimensions carry a business validity ``[start_date, end_date)``
and a soft-delete ``removed_date``; "live" means not removed. Validity
range joins are turned into equi-joins by exploding each version into the
dates of the job's span that it covers, so no nested-loop join is needed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewpay.config import DAY_PERIOD, OPEN_DATE, RULES, WEEK_DESCRIPTION, Rules, Span
from crewpay.functions.columns import (
    digits_to_int,
    explode_days,
    is_live,
    period_code,
)

POSITION_COLUMNS = [
    "position_id",
    "employee_id",
    "store_id",
    "role_id",
    "payee_id",
    "title_id",
    "start_date",
    "end_date",
]


def typed_transactions(txns: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Tag each fact row with its kind and resolve its store.

    Sales, production and transfers keep the store in ``line_number``;
    shrinkage readings keep it as raw text in ``store_code``. ``target`` is
    only meaningful on shrinkage readings.
    """
    et = F.col("event_type")
    kind = (
        F.when(et == rules.sale_type, "sale")
        .when(et == rules.production_type, "production")
        .when(et == rules.transfer_type, "transfer")
        .when(et == rules.shrinkage_type, "shrinkage")
    )
    return (
        txns.withColumn("kind", kind)
        .withColumn(
            "store_id",
            F.when(
                F.col("kind").isin("sale", "production", "transfer"),
                F.col("line_number").try_cast("int"),
            ).when(F.col("kind") == "shrinkage", digits_to_int("store_code")),
        )
        .withColumn("station", digits_to_int("station_id"))
        .withColumn("target", F.when(F.col("kind") == "shrinkage", F.col("target")))
    )


def day_period_dates(periods: DataFrame) -> DataFrame:
    """The date of each live day period; other periods get NULL."""
    live_day = (F.col("period_type") == DAY_PERIOD) & is_live()
    return periods.select("period_id", F.when(live_day, F.col("start_date")).alias("day_date"))


def live_weeks(periods: DataFrame) -> DataFrame:
    return periods.filter((F.col("description") == WEEK_DESCRIPTION) & is_live())


def week_day_periods(periods: DataFrame) -> DataFrame:
    """Each live week with the live day periods that start between its start
    and end date, both inclusive; as a week ends where the next starts, a
    full week has eight days."""
    weeks = live_weeks(periods).select(
        F.col("period_id").alias("week_period_id"),
        F.explode(F.sequence("start_date", "end_date")).alias("day_date"),
    )
    days = periods.filter(
        F.col("description").isNull() & (F.col("period_type") == DAY_PERIOD) & is_live()
    ).select(F.col("period_id").alias("day_period_id"), F.col("start_date").alias("day_date"))
    return weeks.join(days, "day_date").select("week_period_id", "day_period_id", "day_date")


def positions_live(positions: DataFrame) -> DataFrame:
    return positions.filter(is_live())


def positions_current(positions: DataFrame) -> DataFrame:
    """Live versions flagged latest, whatever their dates."""
    return positions.filter(is_live() & F.col("is_last"))


def roster_candidate_filter() -> F.Column:
    """Versions the daily roster may use: end-dated ones even if removed,
    plus current ones."""
    return (F.col("end_date") != F.lit(OPEN_DATE)) | (F.col("is_last") & is_live())


def positions_roster_candidates(positions: DataFrame) -> DataFrame:
    """The daily roster's candidate versions, each counted once."""
    return positions.filter(roster_candidate_filter()).select(*POSITION_COLUMNS).distinct()


def positions_by_day(versions: DataFrame, span: Span) -> DataFrame:
    """One row per version and date of the span it is effective on."""
    return versions.select(
        F.explode(explode_days(F.col("start_date"), F.col("end_date"), span)).alias("work_date"),
        *[c for c in versions.columns],
    )


def positions_as_of(positions: DataFrame, span: Span, mode: str) -> DataFrame:
    """Position versions in force on each date of the span.

    ``live``: not removed and effective. ``roster``: the daily roster's
    candidates, effective. ``current``: live and latest, dates ignored
    (returned once, without a date).
    """
    if mode == "current":
        return positions_current(positions).select(*POSITION_COLUMNS)
    if mode == "live":
        versions = positions_live(positions).select(*POSITION_COLUMNS)
    elif mode == "roster":
        versions = positions_roster_candidates(positions)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return positions_by_day(versions, span).select("work_date", *POSITION_COLUMNS)


def role_stations(role_shares: DataFrame) -> DataFrame:
    """Station of each (store, role) from the catalogue; a role listed at two
    stations has both. A zero share still places the role."""
    return role_shares.groupBy("store_id", "role_id", "station_id").agg(
        F.min("layout_id").alias("layout_id")
    )


def select_stores(spark: SparkSession, role_shares: DataFrame, store_ids: Iterable[int]) -> DataFrame:
    """Stores chosen by a list of ids bound as a query parameter, never
    spliced into the query text."""
    ids = sorted({int(i) for i in store_ids})
    return spark.sql(
        "SELECT DISTINCT store_id, layout_id FROM {catalogue} "
        "WHERE array_contains(:store_ids, store_id)",
        args={"store_ids": F.array(*[F.lit(i) for i in ids])},
        catalogue=role_shares,
    )


def period_context(deposits: DataFrame, periods: DataFrame) -> DataFrame:
    """Each payroll run of a live period with its dates, zero-padded period
    code and whether it is that period's latest run."""
    runs = deposits.select("run_id", "period_id").distinct()
    latest = deposits.groupBy("period_id").agg(F.max("run_id").alias("latest_run_id"))
    live = periods.filter(is_live()).select(
        "period_id", "start_date", "end_date", period_code("name").alias("period_code")
    )
    return (
        runs.join(live, "period_id")
        .join(latest, "period_id")
        .select(
            "run_id",
            "period_id",
            "start_date",
            "end_date",
            "period_code",
            (F.col("run_id") == F.col("latest_run_id")).alias("is_latest"),
        )
    )


def run_context(runs: DataFrame, periods: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Each run (run_id, period_id, user_id) with its live period's start
    date and zero-padded period code, and the run user's live e-mail. A run
    whose period is missing or removed keeps NULL dates; a missing user
    gives a NULL e-mail. Periods and users are dimensions, one row per key
    once live versions are kept."""
    live = periods.filter(is_live()).select(
        "period_id", F.col("start_date").alias("period_start"), period_code("name").alias("period_code")
    )
    out = runs.select("run_id", "period_id", "user_id").join(live, "period_id", "left")
    if users is None:
        return out.withColumn("email", F.lit(None).cast("string"))
    mail = users.filter(is_live()).select("user_id", "email")
    return out.join(mail, "user_id", "left").select(
        "run_id", "period_id", "period_start", "period_code", "user_id", "email"
    )
