"""Jobs that enrich the daily facts, follow campaigns and credit employees.

The crediting rules join the day's in-unit facts to the present roster of
the same store and date. The campaign jobs line up campaign production
and sales with running totals; a crediting run for one or more dates ties it
all together and writes facts, assignments and a log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewpay.config import DEFAULT_SPAN, RULES, Rules, Span, span_of
from crewpay.functions.columns import MEASURE_TYPE
from crewpay.operators import campaigns as cp
from crewpay.operators import crediting as cr
from crewpay.operators import dimensions as dims
from crewpay.plans.attendance import ROSTER_CTES, roster_of
from crewpay.plans.calendar import SPAN_DATES_SQL, SPAN_END, SPAN_START, digits_sql
from crewpay.session import ensure_checkpoint_dir, work_dir
from crewpay.sources import Tables
from crewpay.sources.store import kept_aside, read_if_exists, read_slices, replace_slices, write_table

# Date up to which the campaign snapshot job reads progress.
SNAPSHOT_DATE = dt.date(2024, 3, 15)
# Run date of the one-day crediting run and its clock, stamped on created
# rows and log entries.
RUN_DATE = dt.date(2024, 3, 12)
RUN_CLOCK = dt.datetime(2024, 3, 13, 2, 0, 0)
# Columns of the table of all credits; the last four are set on indicators.
CREDIT_COLUMNS = [*cr.ASSIGNMENT_COLUMNS, "original_date", "type_tag", "participation", "attended"]


def enrich_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Station and factor for in-unit sales and transfers of every day; the
    fact table with them written in place is kept in the work folder."""
    t = Tables(spark, base)
    write_table(cr.enrich_in_place(t.txns, t.product_factors, None), work_dir(spark, "txns_enriched"), ["txn_date"])
    return cr.enrich_transactions(t.txns, t.product_factors, None)


def campaign_gate(spark: SparkSession, base: str, span: Span = DEFAULT_SPAN) -> DataFrame:
    """For each run date, whether it lies in the campaign season; a log row
    is appended for each run either way."""
    gate = cp.campaign_gate(Tables(spark, base).campaigns, span)
    write_table(cp.gate_log(gate, RUN_CLOCK), work_dir(spark, "campaign_log"), mode="append")
    return gate


def _production(t: Tables) -> DataFrame:
    return cp.campaign_production(t.txns, t.campaigns, t.product_factors)


def _sales(t: Tables) -> DataFrame:
    return cp.campaign_sales(t.txns, t.campaigns)


def campaign_production(spark: SparkSession, base: str) -> DataFrame:
    """Campaign production with the day's factor and a running total."""
    return _production(Tables(spark, base))


def campaign_sales(spark: SparkSession, base: str) -> DataFrame:
    """Campaign sales with a running total."""
    return _sales(Tables(spark, base))


def campaign_progress(spark: SparkSession, base: str) -> DataFrame:
    """Production and sales lined up by store, product and date."""
    t = Tables(spark, base)
    return cp.campaign_progress(_production(t), _sales(t)).select(*cp.PROGRESS_COLUMNS)


def campaign_snapshot(spark: SparkSession, base: str, run_date: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Progress up to the run date with each product's latest day and total."""
    t = Tables(spark, base)
    progress = cp.campaign_progress(_production(t), _sales(t))
    return cp.campaign_snapshot(progress, run_date).select(*cp.SNAPSHOT_COLUMNS)


def _assign(rule, spark: SparkSession, base: str, span: Span) -> DataFrame:
    t = Tables(spark, base)
    return rule(t, roster_of(t, span), span)


def assign_by_station(spark: SparkSession, base: str, span: Span = DEFAULT_SPAN) -> DataFrame:
    """Sales, production and transfers credited at the product's stations."""
    return _assign(lambda t, r, s: cr.assign_by_station(t.txns, t.product_factors, r, s), spark, base, span)


def assign_shrinkage(spark: SparkSession, base: str, span: Span = DEFAULT_SPAN) -> DataFrame:
    """Shrinkage readings credited to everyone present in the store."""
    return _assign(lambda t, r, s: cr.assign_shrinkage(t.txns, r, s), spark, base, span)


def assign_express(spark: SparkSession, base: str, span: Span = DEFAULT_SPAN) -> DataFrame:
    """Sales without a product credited to everyone present in the store."""
    return _assign(lambda t, r, s: cr.assign_express(t.txns, r, s), spark, base, span)


def assign_price_section(spark: SparkSession, base: str, span: Span = DEFAULT_SPAN) -> DataFrame:
    """Price-section sales credited to those present at its stations."""
    return _assign(lambda t, r, s: cr.assign_price_section(t.txns, r, s), spark, base, span)


def replace_assignments(spark: SparkSession, fresh: DataFrame, path: str, span: Span, rules: Rules = RULES) -> DataFrame:
    """Replace the span's in-unit slice of the assignment table at ``path``
    (partitioned by txn_date) with ``fresh``. Only the span's date
    partitions are rewritten, and rows of other units in them are kept, so
    running a date twice gives the same table."""
    existing = read_slices(spark, path, ["txn_date"])
    if existing is None:
        write_table(fresh.select(*cr.ASSIGNMENT_COLUMNS), path, ["txn_date"])
    else:
        other_units = existing.filter(
            cr.in_span("txn_date", span) & ~F.col("unit_id").eqNullSafe(F.lit(rules.unit_id))
        ).select(*cr.ASSIGNMENT_COLUMNS)
        # The partitions are rewritten from a checkpointed copy, never read
        # while being overwritten.
        ensure_checkpoint_dir(spark)
        nxt = fresh.select(*cr.ASSIGNMENT_COLUMNS).unionByName(other_units).checkpoint(eager=True)
        # Every stored date of the span is replaced, also one without new credits.
        stored = existing.filter(cr.in_span("txn_date", span)).select("txn_date").distinct().checkpoint(eager=True)
        replace_slices(nxt, stored.unionByName(nxt.select("txn_date")), path, ["txn_date"])
    return read_slices(spark, path, ["txn_date"]).select(*cr.ASSIGNMENT_COLUMNS)


def daily_assignments(spark: SparkSession, base: str, span: Span = DEFAULT_SPAN) -> DataFrame:
    """The day's credits of all four rules, replacing each date's slice."""
    t = Tables(spark, base)
    fresh = cr.daily_assignments(t.txns, t.product_factors, roster_of(t, span), span, role_shares=t.role_shares)
    return replace_assignments(spark, fresh, work_dir(spark, "assignments"), span)


def employee_daily_credits(spark: SparkSession, base: str, span: Span = DEFAULT_SPAN) -> DataFrame:
    """Per employee, day and kind of fact: how many transactions were
    credited to them and the units those transactions carry, the base a
    commission is computed on. Credits join back to the facts on the
    transaction id, then a partial aggregate per employee and day."""
    t = Tables(spark, base)
    credits = cr.daily_assignments(t.txns, t.product_factors, roster_of(t, span), span, role_shares=t.role_shares)
    kinds = dims.typed_transactions(t.txns).select("txn_id", "kind", "value")
    return (
        credits.select("txn_id", "txn_date", "employee_id")
        .join(kinds, "txn_id")
        .groupBy("employee_id", "txn_date", "kind")
        .agg(
            F.count(F.lit(1)).alias("n_credits"),
            F.sum("value").cast("decimal(25,10)").alias("units"),
        )
    )


def _current_facts(spark: SparkSession, t: Tables, path: str) -> DataFrame:
    """The dates that earlier runs wrote to ``path``, and the source's facts
    of all other dates."""
    source = cp.with_indicator_columns(t.txns)
    stored = read_if_exists(spark, path)
    if stored is None:
        return source
    untouched = source.join(stored.select("txn_date").distinct(), "txn_date", "left_anti")
    return untouched.select(*source.columns).unionByName(read_slices(spark, path, ["txn_date"]))


def _stored_shares(roster: DataFrame, shares: DataFrame | None) -> DataFrame:
    """The roster with the shares and statuses of the stored share table;
    rows that table lacks keep their catalogue share."""
    if shares is None:
        return roster
    keys = ["store_id", "station_id", "role_id", "employee_id", "work_date"]
    stored = shares.select(*keys, F.col("share").alias("_share"), F.col("status").alias("_status"))
    return (
        roster.join(stored, keys, "left")
        .withColumn("share", F.coalesce("_share", "share"))
        .withColumn("status", F.coalesce("_status", "status"))
        .select(*roster.columns)
    )


def _next_credits(
    fresh: DataFrame, stored: DataFrame | None, t: Tables, shares: DataFrame | None, run: Span, rules: Rules
) -> DataFrame:
    """All rows of the credit partitions that a run changes: the run dates'
    and those whose indicator credits get another stamp."""
    stamps = ["participation", "attended"]
    if stored is None:
        rows = fresh.withColumn("_changed", F.lit(True))
        for name, kind in (("participation", MEASURE_TYPE), ("attended", "int")):
            rows = rows.withColumn(f"_{name}", F.lit(None).cast(kind))
    else:
        replaced = cr.in_span("txn_date", run) & F.col("unit_id").eqNullSafe(F.lit(rules.unit_id))
        kept = stored.filter(~replaced).withColumn("_changed", cr.in_span("txn_date", run))
        kept = kept.withColumnsRenamed({name: f"_{name}" for name in stamps})
        rows = fresh.withColumn("_changed", F.lit(True)).unionByName(kept, allowMissingColumns=True)
    tagged = F.col("type_tag").isNotNull()
    indicators, regular = rows.filter(tagged), rows.filter(~tagged)
    # Shares are stamped from the production days, whichever those are.
    first, last = indicators.agg(F.min("original_date"), F.max("original_date")).first()
    days = Span(first, last) if first else run
    stamped = cp.stamp_participation(indicators, _stored_shares(roster_of(t, days, rules), shares), rules)
    same = F.lit(True)
    for name in stamps:
        same = same & F.col(name).eqNullSafe(F.col(f"_{name}"))
    stamped = kept_aside(stamped.withColumn("_changed", F.col("_changed") | ~same), "stamped")
    changed = stamped.filter("_changed").select("txn_date").unionByName(fresh.select("txn_date")).distinct()
    return (
        stamped.unionByName(regular, allowMissingColumns=True)
        .join(changed, "txn_date", "left_semi")
        .select(*CREDIT_COLUMNS)
    )


def _last_id(spark: SparkSession, facts: DataFrame, issued: str) -> Column:
    """The largest transaction id in use or ever issued. Ids of replaced
    indicators are only found in the table ``issued``."""
    used = facts.agg(F.coalesce(F.max("txn_id"), F.lit(0))).scalar()
    earlier = read_if_exists(spark, issued)
    return used if earlier is None else F.greatest(used, earlier.agg(F.max("last_id")).scalar())


def credit_transactions(
    spark: SparkSession,
    t: Tables,
    sales_orders: DataFrame,
    run_dates: dt.date | Span,
    now: dt.datetime,
    out: str,
    rules: Rules = RULES,
    shares: DataFrame | None = None,
) -> DataFrame:
    """The crediting runs of one date, or of every date of a span in one pass.

    Enriches each date's facts; inside the campaign season it also creates
    the date's indicator transactions from the campaign snapshot and credits
    and stamps them; in every case it replaces the date's regular credits.
    Writes ``facts``, ``assignments`` and ``log`` (a row for each run date) under
    ``out`` and returns the assignments of all dates. A span gives what its dates
    give one after the other, but for the ids of the indicators.

    Runs share ``out``: each starts from the facts that the earlier ones wrote,
    numbers new indicators after the largest id ever used, so that a repeated run
    issues new ids (``issued_ids`` keeps the last one), keeps the credits of other units and stamps the indicator credits of all
    dates anew. Stamps come from ``shares``, the stored table of rebalanced
    shares, and from the catalogue where it has no row.
    """
    run = span_of(run_dates)
    roster = roster_of(t, run)
    gate = cp.campaign_gate(t.campaigns, run)
    write_table(cp.gate_log(gate, now), f"{out}/log", mode="append")

    progress = kept_aside(cp.campaign_progress(_production(t), _sales(t)), "progress")
    snapshot = kept_aside(cp.run_snapshots(progress, gate), "snapshot")
    # Only the run dates and the dates new indicators land on change: those
    # fact partitions are rewritten, the rest of the table is not touched.
    dates = (
        snapshot.select(F.col("max_date").alias("txn_date"))
        .unionByName(gate.select(F.col("run_date").alias("txn_date")))
        .distinct()
    )
    current = _current_facts(spark, t, f"{out}/facts")
    id_base = _last_id(spark, current, f"{out}/issued_ids")
    scoped = current.join(F.broadcast(dates), "txn_date", "left_semi")
    facts = cr.enrich_in_place(scoped, t.product_factors, run, rules)
    facts = cp.campaign_indicators(facts, snapshot, sales_orders, t.campaigns, run, now, rules, id_base=id_base)
    # Kept aside first, as partitions can't be read while they are overwritten. The
    # ids count as issued before anyone can see them.
    facts = kept_aside(facts, "facts")
    write_table(facts.agg(F.max("txn_id").alias("last_id")), f"{out}/issued_ids", mode="append")
    replace_slices(facts, dates, f"{out}/facts", ["txn_date"])
    facts = read_slices(spark, f"{out}/facts", ["txn_date"])

    regular = cr.daily_assignments(facts, t.product_factors, roster, run, rules, role_shares=t.role_shares)
    campaign = cp.assign_campaign(facts, roster, run, rules)
    fresh = kept_aside(regular.unionByName(campaign, allowMissingColumns=True), "credits")
    stored = read_slices(spark, f"{out}/assignments", ["txn_date"])
    credits = kept_aside(_next_credits(fresh, stored, t, shares, run, rules), "next-credits")
    touched = gate.select(F.col("run_date").alias("txn_date")).unionByName(credits.select("txn_date"))
    replace_slices(credits, touched, f"{out}/assignments", ["txn_date"])
    return read_slices(spark, f"{out}/assignments", ["txn_date"]).select(*CREDIT_COLUMNS)


# --- reference SQL -------------------------------------------------------------

_UNIT = "4503599627370497"

_PRESENT = f"""
WITH {ROSTER_CTES},
pres AS (SELECT DISTINCT store_id, station_id, work_date, employee_id FROM daily_roster WHERE is_present),
f AS (SELECT * FROM txns WHERE unit_id = {_UNIT} AND txn_date BETWEEN {SPAN_START} AND {SPAN_END})
"""

_CREDIT = (
    "SELECT DISTINCT f.tenant, f.txn_id, substring(CAST(f.txn_id AS VARCHAR), 11, 8) || p.employee_id AS set_number, "
    "f.txn_date, f.sales_order_id, p.employee_id, f.unit_id"
)

ASSIGN_BY_STATION_SQL = _PRESENT + f"""
{_CREDIT}
FROM f JOIN (SELECT DISTINCT store_id, product_id, station_id FROM product_factors) ps
  ON ps.store_id = f.line_number AND ps.product_id = f.product_id
JOIN pres p ON p.store_id = f.line_number AND p.station_id = ps.station_id AND p.work_date = f.txn_date
WHERE f.event_type IN ('VENTA DIARIA', 'PRODUCCION DIARIA', 'TRANSFERENCIA DIARIA') AND f.product_id IS NOT NULL
"""

ASSIGN_SHRINKAGE_SQL = _PRESENT + f"""
{_CREDIT}
FROM f JOIN pres p ON p.store_id = {digits_sql('f.store_code')} AND p.work_date = f.txn_date
WHERE f.event_type = 'MERMA'
"""

ASSIGN_EXPRESS_SQL = _PRESENT + f"""
{_CREDIT}
FROM f JOIN pres p ON p.store_id = f.line_number AND p.work_date = f.txn_date
WHERE f.event_type = 'VENTA DIARIA' AND f.product_id IS NULL
"""

ASSIGN_PRICE_SECTION_SQL = _PRESENT + f"""
{_CREDIT}
FROM f JOIN pres p ON p.store_id = f.line_number AND p.work_date = f.txn_date AND p.station_id IN (1, 3, 4)
WHERE f.event_type = 'VENTA DIARIA' AND f.product_id = '9999999908026'
"""


def _body(sql: str) -> str:
    return sql[len(_PRESENT):]


DAILY_ASSIGNMENTS_SQL = _PRESENT + "\nUNION\n".join(
    _body(s) for s in (ASSIGN_BY_STATION_SQL, ASSIGN_SHRINKAGE_SQL, ASSIGN_EXPRESS_SQL, ASSIGN_PRICE_SECTION_SQL)
)

ENRICH_TRANSACTIONS_SQL = f"""
SELECT txn_id, txn_date, store_id, product_id, station_id, factor FROM (
  SELECT f.txn_id, f.txn_date, CAST(f.line_number AS INTEGER) AS store_id, f.product_id, pf.station_id, pf.factor,
    row_number() OVER (PARTITION BY f.txn_id ORDER BY
      (pf.start_date <= f.txn_date AND f.txn_date <= pf.end_date) DESC, pf.start_date DESC, pf.station_id,
      pf.end_date, pf.factor) AS rn
  FROM txns f JOIN product_factors pf ON pf.store_id = f.line_number AND pf.product_id = f.product_id
  WHERE f.unit_id = {_UNIT} AND f.event_type IN ('VENTA DIARIA', 'TRANSFERENCIA DIARIA') AND f.product_id IS NOT NULL
) x WHERE rn = 1
"""

CAMPAIGN_GATE_SQL = f"""
SELECT d.work_date AS run_date, coalesce(d.work_date BETWEEN b.lo AND b.hi, false) AS inside
FROM ({SPAN_DATES_SQL}) d,
  (SELECT min(production_start_date) AS lo, max(sales_end_date) AS hi FROM campaigns) b
"""

CAMPAIGN_CTES = f"""
prod AS (
  SELECT txn_id, CAST(line_number AS INTEGER) AS store_id, product_id, {digits_sql('station_id')} AS station_id,
    txn_date AS production_date, value AS units, product_name
  FROM txns WHERE event_type = 'PRODUCCION DIARIA' AND unit_id = {_UNIT}),
pj AS (
  SELECT p.* FROM prod p JOIN campaigns c
    ON c.store_id = p.store_id AND c.product_id = p.product_id
   AND p.production_date BETWEEN c.production_start_date AND c.production_end_date
  WHERE p.station_id IN (1, 3)),
pf AS (
  SELECT pj.*, (
    SELECT f.factor FROM product_factors f
    WHERE f.store_id = pj.store_id AND f.product_id = pj.product_id
      AND f.start_date <= pj.production_date AND pj.production_date <= f.end_date
    ORDER BY f.start_date DESC, f.station_id, f.end_date, f.factor LIMIT 1) AS factor
  FROM pj),
produced AS (
  SELECT txn_id, store_id, product_id, station_id, production_date, units, factor, product_name,
    sum(units) OVER (PARTITION BY store_id, product_id ORDER BY production_date) AS cum_produced
  FROM pf WHERE factor IS NOT NULL),
sold AS (
  SELECT s.txn_id, CAST(s.line_number AS INTEGER) AS store_id, s.product_id, s.txn_date AS sale_date,
    s.value AS units,
    sum(s.value) OVER (PARTITION BY s.line_number, s.product_id ORDER BY s.txn_date) AS cum_sold
  FROM txns s JOIN campaigns c
    ON c.store_id = s.line_number AND c.product_id = s.product_id
   AND s.txn_date BETWEEN c.sales_start_date AND c.sales_end_date
  WHERE s.event_type = 'VENTA DIARIA'),
progress AS (
  SELECT p.store_id, p.product_id, p.station_id, p.production_date, p.units, p.cum_produced, p.factor,
    coalesce(s.units, 0) AS sold_units, coalesce(s.cum_sold, 0) AS cum_sold, p.product_name
  FROM produced p FULL JOIN sold s
    ON p.store_id = s.store_id AND p.product_id = s.product_id AND p.production_date = s.sale_date)
"""

CAMPAIGN_PRODUCTION_SQL = f"WITH {CAMPAIGN_CTES} SELECT * FROM produced"
CAMPAIGN_SALES_SQL = f"WITH {CAMPAIGN_CTES} SELECT * FROM sold"
CAMPAIGN_PROGRESS_SQL = f"""
WITH {CAMPAIGN_CTES}
SELECT store_id, product_id, station_id, production_date, units, cum_produced, factor, sold_units, cum_sold
FROM progress
"""
CAMPAIGN_SNAPSHOT_SQL = f"""
WITH {CAMPAIGN_CTES},
kept AS (SELECT * FROM progress WHERE production_date IS NOT NULL AND production_date <= DATE '2024-03-15')
SELECT store_id, product_id, station_id, production_date, cum_produced, cum_sold,
  max(production_date) OVER (PARTITION BY store_id, product_id) AS max_date,
  max(cum_produced) OVER (PARTITION BY store_id, product_id) AS max_cum
FROM kept
"""

EMPLOYEE_DAILY_CREDITS_SQL = f"""
WITH credits AS ({DAILY_ASSIGNMENTS_SQL})
SELECT c.employee_id, c.txn_date,
  CASE t.event_type WHEN 'VENTA DIARIA' THEN 'sale' WHEN 'PRODUCCION DIARIA' THEN 'production'
    WHEN 'TRANSFERENCIA DIARIA' THEN 'transfer' WHEN 'MERMA' THEN 'shrinkage' END AS kind,
  count(*) AS n_credits, CAST(sum(t.value) AS DECIMAL(25,10)) AS units
FROM credits c JOIN txns t ON t.txn_id = c.txn_id
GROUP BY ALL
"""
