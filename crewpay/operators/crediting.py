"""Transaction enrichment and crediting.

The day's in-unit facts are credited to the employees present that day:
sales, production and transfers to everyone present at the product's
station, shrinkage readings and product-less ("express") sales to everyone
present in the store, and the price-section product to those present at
fixed stations. A credit carries a set number built from the transaction
id and the employee id.

Joins are equi-joins on (store, date) or (store, station, date). Both
sides are de-duplicated before joining so that the fan-out is exactly
transactions x crew, and the only wide step after the join is the final
set de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewpay.config import RULES, Rules, Span
from crewpay.functions.columns import digits_to_int, in_time, set_number
from crewpay.operators.dimensions import typed_transactions

ASSIGNMENT_COLUMNS = [
    "tenant",
    "txn_id",
    "set_number",
    "txn_date",
    "sales_order_id",
    "employee_id",
    "unit_id",
]
TXN_CARRIED = ["tenant", "txn_id", "txn_date", "sales_order_id", "unit_id"]


def in_span(c: str | Column, span: Span) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.between(F.lit(span.start), F.lit(span.end))


def unit_day_facts(txns: DataFrame, span: Span, rules: Rules = RULES) -> DataFrame:
    """In-unit fact rows dated inside the span."""
    return txns.filter((F.col("unit_id") == F.lit(rules.unit_id)) & in_span("txn_date", span))


def present_at_stations(roster: DataFrame) -> DataFrame:
    """(store, station, date, employee) of present roster rows, any status,
    placeholders included, each once."""
    return (
        roster.filter(F.col("is_present") == F.lit(True))
        .select("store_id", "station_id", "work_date", "employee_id")
        .distinct()
    )


def present_in_stores(roster: DataFrame) -> DataFrame:
    return present_at_stations(roster).select("store_id", "work_date", "employee_id").distinct()


def _credit(facts: DataFrame, crew: DataFrame, keys: list[str]) -> DataFrame:
    """Join facts (with store_id and txn_date, plus any extra keys) to the
    present crew and shape the credits."""
    j = facts.withColumnRenamed("txn_date", "work_date").join(crew, keys)
    return j.select(
        "tenant",
        "txn_id",
        set_number("txn_id", "employee_id").alias("set_number"),
        F.col("work_date").alias("txn_date"),
        "sales_order_id",
        "employee_id",
        "unit_id",
    )


def each_credit_once(credits: DataFrame) -> DataFrame:
    """The credits without repeats.

    A crew multiplies the facts it is joined to, and hardly any credit repeats. So
    credits are dealt out first and sorted then: no task of the join keeps all that it
    has made in a hash table. The set number follows from the keys; as a text that is
    aggregated, it makes Spark group by sorting."""
    keys = ["txn_id", "employee_id", "txn_date", "sales_order_id", "tenant", "unit_id"]
    once = credits.repartition(*keys).groupBy(*keys).agg(F.first("set_number").alias("set_number"))
    return once.select(*ASSIGNMENT_COLUMNS)


def product_stations(product_factors: DataFrame) -> DataFrame:
    """Every station a store's product has been made at, validity ignored."""
    return product_factors.select("store_id", "product_id", "station_id").distinct()


def assign_by_station(
    txns: DataFrame, product_factors: DataFrame, roster: DataFrame, span: Span, rules: Rules = RULES,
    distinct: bool = True,
) -> DataFrame:
    """Sales, production and transfers credited to everyone present at each
    station the store's product is made at. A product that moved station is
    credited at both."""
    kinds = [rules.sale_type, rules.production_type, rules.transfer_type]
    facts = (
        unit_day_facts(txns, span, rules)
        .filter(F.col("event_type").isin(*kinds) & F.col("product_id").isNotNull())
        .select(*TXN_CARRIED, "product_id", F.col("line_number").cast("int").alias("store_id"))
        .join(product_stations(product_factors), ["store_id", "product_id"])
        .drop("product_id")
    )
    out = _credit(facts, present_at_stations(roster), ["store_id", "station_id", "work_date"])
    return out.distinct() if distinct else out


def assign_shrinkage(txns: DataFrame, roster: DataFrame, span: Span, rules: Rules = RULES, distinct: bool = True
) -> DataFrame:
    """Shrinkage readings credited to everyone present in the store."""
    facts = (
        unit_day_facts(txns, span, rules)
        .filter(F.col("event_type") == rules.shrinkage_type)
        .select(*TXN_CARRIED, digits_to_int("store_code").alias("store_id"))
        .filter(F.col("store_id").isNotNull())
    )
    out = _credit(facts, present_in_stores(roster), ["store_id", "work_date"])
    return out.distinct() if distinct else out


def assign_express(txns: DataFrame, roster: DataFrame, span: Span, rules: Rules = RULES, distinct: bool = True
) -> DataFrame:
    """Sales without a product credited to everyone present in the store."""
    facts = (
        unit_day_facts(txns, span, rules)
        .filter((F.col("event_type") == rules.sale_type) & F.col("product_id").isNull())
        .select(*TXN_CARRIED, F.col("line_number").cast("int").alias("store_id"))
    )
    out = _credit(facts, present_in_stores(roster), ["store_id", "work_date"])
    return out.distinct() if distinct else out


def assign_price_section(txns: DataFrame, roster: DataFrame, span: Span, rules: Rules = RULES, distinct: bool = True
) -> DataFrame:
    """Sales of the price-section product credited to those present at the
    price-section stations, whatever the product factors say."""
    facts = (
        unit_day_facts(txns, span, rules)
        .filter(
            (F.col("event_type") == rules.sale_type)
            & (F.col("product_id") == rules.price_section_product)
        )
        .select(*TXN_CARRIED, F.col("line_number").cast("int").alias("store_id"))
    )
    crew = (
        present_at_stations(roster)
        .filter(F.col("station_id").isin(*rules.price_section_stations))
        .select("store_id", "work_date", "employee_id")
        .distinct()
    )
    out = _credit(facts, crew, ["store_id", "work_date"])
    return out.distinct() if distinct else out


def credit_targets(
    txns: DataFrame, product_factors: DataFrame, role_shares: DataFrame, span: Span, rules: Rules = RULES
) -> DataFrame:
    """Every in-unit fact of the span with each (store, station) its rules
    credit: the product's stations for sales, production and transfers;
    the price-section stations for that product; every catalogue station
    of the store for shrinkage readings and product-less sales."""
    facts = unit_day_facts(txns, span, rules)
    kinds = [rules.sale_type, rules.production_type, rules.transfer_type]
    by_station = (
        facts.filter(F.col("event_type").isin(*kinds) & F.col("product_id").isNotNull())
        .select(*TXN_CARRIED, "product_id", F.col("line_number").cast("int").alias("store_id"))
        .join(product_stations(product_factors), ["store_id", "product_id"])
        .drop("product_id")
    )
    price = facts.filter(
        (F.col("event_type") == rules.sale_type) & (F.col("product_id") == rules.price_section_product)
    ).select(
        *TXN_CARRIED,
        F.col("line_number").cast("int").alias("store_id"),
        F.explode(F.array(*[F.lit(s) for s in rules.price_section_stations])).alias("station_id"),
    )
    store_wide = facts.filter(
        (F.col("event_type") == rules.shrinkage_type)
        | ((F.col("event_type") == rules.sale_type) & F.col("product_id").isNull())
    ).select(
        *TXN_CARRIED,
        F.when(F.col("event_type") == rules.shrinkage_type, digits_to_int("store_code"))
        .otherwise(F.col("line_number").cast("int"))
        .alias("store_id"),
    )
    store_stations = role_shares.select("store_id", "station_id").distinct()
    store_wide = store_wide.join(store_stations, "store_id")
    cols = [*TXN_CARRIED, "store_id", "station_id"]
    return by_station.select(*cols).unionByName(price.select(*cols)).unionByName(store_wide.select(*cols))


def daily_assignments(
    txns: DataFrame,
    product_factors: DataFrame,
    roster: DataFrame,
    span: Span,
    rules: Rules = RULES,
    role_shares: DataFrame | None = None,
) -> DataFrame:
    """The set union of the four crediting rules for every date of the span.

    With ``role_shares`` (the catalogue the roster was built from), all
    facts are first mapped to the stations they credit and joined to the
    present crew once; store-wide credits reach an employee through each
    station they are present at, and ``each_credit_once`` keeps one.
    Without it, the four rules are joined separately."""
    if role_shares is not None:
        targets = credit_targets(txns, product_factors, role_shares, span, rules)
        return each_credit_once(_credit(targets, present_at_stations(roster), ["store_id", "station_id", "work_date"]))
    parts = [
        assign_by_station(txns, product_factors, roster, span, rules, distinct=False),
        assign_shrinkage(txns, roster, span, rules, distinct=False),
        assign_express(txns, roster, span, rules, distinct=False),
        assign_price_section(txns, roster, span, rules, distinct=False),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return each_credit_once(out)


def known_next_day() -> Column:
    """Whether a fact was there when its day was closed."""
    return in_time(F.col("modified_at"), F.col("txn_date"))


def missed_credits(
    txns: DataFrame,
    product_factors: DataFrame,
    roster: DataFrame,
    late_days: DataFrame,
    role_shares: DataFrame,
    span: Span,
    rules: Rules = RULES,
) -> DataFrame:
    """The credits that runs on the days themselves could not give: those of facts
    that came late (``is_late_fact``), and those of all others to the employees whose
    presence is only known from late readings (``late_days``)."""
    found_late = roster.join(late_days, ["store_id", "employee_id", "work_date"], "left_semi")
    of_late_facts = daily_assignments(txns.filter(~known_next_day()), product_factors, roster, span, rules, role_shares)
    of_others = daily_assignments(txns.filter(known_next_day()), product_factors, found_late, span, rules, role_shares)
    return of_late_facts.withColumn("is_late_fact", F.lit(True)).unionByName(
        of_others.withColumn("is_late_fact", F.lit(False))
    )


def uncredited_transactions(
    txns: DataFrame,
    product_factors: DataFrame,
    role_shares: DataFrame,
    roster: DataFrame,
    span: Span,
    rules: Rules = RULES,
) -> DataFrame:
    """The span's in-unit facts that credit nobody, each with the first ``reason``
    that holds: unknown ``kind`` or ``store``, a missing ``product``, no ``station``
    for it, or nobody in ``attendance`` where the credit would go."""
    crew = present_at_stations(roster).select("store_id", "station_id", F.col("work_date").alias("txn_date")).distinct()
    targets = credit_targets(txns, product_factors, role_shares, span, rules)
    credited = targets.join(crew, ["store_id", "station_id", "txn_date"], "left_semi").select("txn_id").distinct()
    facts = typed_transactions(unit_day_facts(txns, span, rules), rules).join(credited, "txn_id", "left_anti")

    stores = role_shares.select("store_id", F.lit(True).alias("_store")).distinct()
    made = product_factors.select("store_id", "product_id", F.lit(True).alias("_made")).distinct()
    is_sale, has_product = F.col("kind") == "sale", F.col("product_id").isNotNull()
    price_sale = is_sale & has_product & (F.col("product_id") == rules.price_section_product)
    by_station = has_product & (F.col("kind") != "shrinkage") & ~F.coalesce(price_sale, F.lit(False))
    reason = (
        F.when(F.col("kind").isNull(), "kind")
        .when(F.col("_store").isNull(), "store")
        .when(F.col("kind").isin("production", "transfer") & ~has_product, "product")
        .when(by_station & F.col("_made").isNull(), "station")
        .otherwise("attendance")
    )
    return (
        facts.join(stores, "store_id", "left")
        .join(made, ["store_id", "product_id"], "left")
        .select("txn_id", "txn_date", "event_type", "store_id", "product_id", "value", reason.alias("reason"))
    )


def replace_assignment_slice(
    existing: DataFrame | None, fresh: DataFrame, span: Span, rules: Rules = RULES
) -> DataFrame:
    """The assignment table after replacing the in-unit rows dated in the
    span by ``fresh``; rows of other dates and units stay. Replacing with
    the same rows again changes nothing."""
    if existing is None:
        return fresh.select(*ASSIGNMENT_COLUMNS)
    slice_ = (F.col("unit_id") == F.lit(rules.unit_id)) & in_span("txn_date", span)
    kept = existing.filter(~F.coalesce(slice_, F.lit(False)))
    return kept.select(*fresh.columns).unionByName(fresh)


# --- enrichment ------------------------------------------------------------


def factor_candidates(product_factors: DataFrame) -> DataFrame:
    """One row per (store, product) with its factor versions sorted by
    latest start, then lowest station. A product has a handful of versions,
    so each array stays small."""
    version = F.struct(
        (-F.unix_date("start_date")).alias("order_key"),
        F.col("station_id"),
        F.col("start_date"),
        F.col("end_date"),
        F.col("factor"),
    )
    return product_factors.groupBy("store_id", "product_id").agg(
        F.sort_array(F.collect_list(version)).alias("versions")
    )


def valid_versions(date: Column) -> Column:
    return F.filter("versions", lambda v: (v["start_date"] <= date) & (date <= v["end_date"]))


def choose_factor(date: Column, fallback: bool) -> Column:
    """The version valid on ``date`` with the latest start and lowest
    station; with ``fallback``, the first version overall when none is."""
    valid = F.try_element_at(valid_versions(date), F.lit(1))
    if fallback:
        return F.coalesce(valid, F.try_element_at(F.col("versions"), F.lit(1)))
    return valid


def enrich_transactions(
    txns: DataFrame, product_factors: DataFrame, span: Span | None, rules: Rules = RULES
) -> DataFrame:
    """Station and factor for in-unit sales and transfers with a product
    (of the span's dates, or all dates when ``span`` is None): the store's
    factor version valid on the day, else the latest one; transactions of
    products without factors are left out."""
    in_unit = (
        txns.filter(F.col("unit_id") == F.lit(rules.unit_id))
        if span is None
        else unit_day_facts(txns, span, rules)
    )
    facts = (
        in_unit
        .filter(
            F.col("event_type").isin(rules.sale_type, rules.transfer_type)
            & F.col("product_id").isNotNull()
        )
        .select("txn_id", "txn_date", F.col("line_number").cast("int").alias("store_id"), "product_id")
    )
    chosen = choose_factor(F.col("txn_date"), fallback=True)
    return (
        facts.join(factor_candidates(product_factors), ["store_id", "product_id"])
        .select(
            "txn_id",
            "txn_date",
            "store_id",
            "product_id",
            chosen["station_id"].alias("station_id"),
            chosen["factor"].alias("factor"),
        )
    )


def enrich_in_place(
    txns: DataFrame, product_factors: DataFrame, span: Span | None, rules: Rules = RULES
) -> DataFrame:
    """The fact table with station and factor written onto the enriched
    rows (those ``enrich_transactions`` returns); other rows unchanged.

    One left join to the per-(store, product) factor arrays, so the fact
    table is never shuffled by transaction id or joined to itself."""
    eligible = (
        (F.col("unit_id") == F.lit(rules.unit_id))
        & F.col("event_type").isin(rules.sale_type, rules.transfer_type)
        & F.col("product_id").isNotNull()
    )
    if span is not None:
        eligible = eligible & in_span("txn_date", span)
    cands = factor_candidates(product_factors).withColumnRenamed("store_id", "_store")
    # Other rows hold reading and indicator ids there, beyond a store number.
    store = F.when(eligible, F.col("line_number")).cast("int")
    j = txns.withColumn("_store", store).join(cands, ["_store", "product_id"], "left")
    chosen = choose_factor(F.col("txn_date"), fallback=True)
    hit = F.coalesce(eligible, F.lit(False)) & chosen.isNotNull()
    station = F.when(hit, chosen["station_id"].cast("string")).otherwise(F.col("station_id"))
    target = F.when(hit, chosen["factor"]).otherwise(F.col("target"))
    return j.withColumn("station_id", station).withColumn("target", target).select(*txns.columns)


# --- undistributed roster (disabled rules) ---------------------------------


def undistributed_roster(roster_statuses: DataFrame) -> DataFrame:
    """``(store_id, station_id, work_date, employee_id)`` of everybody whom a
    recorded change names to receive a station's undistributed sales, whatever later
    changes say."""
    named = roster_statuses.filter(F.col("gets_undistributed"))
    return named.select("store_id", "station_id", "work_date", "employee_id").distinct()


def assign_undistributed(
    txns: DataFrame,
    product_factors: DataFrame,
    undistributed_roster: DataFrame,
    span: Span,
    rules: Rules = RULES,
) -> DataFrame:
    """Sales, production and transfers credited to the undistributed roster of the
    product's stations, and price-section sales to that of the price-section
    stations, with no attendance or unit test."""
    day = txns.filter(in_span("txn_date", span) & F.col("product_id").isNotNull())
    crew = undistributed_roster.select("store_id", "station_id", "work_date", "employee_id").distinct()
    kinds = [rules.sale_type, rules.production_type, rules.transfer_type]
    by_station = (
        day.filter(F.col("event_type").isin(*kinds))
        .select(*TXN_CARRIED, "product_id", F.col("line_number").cast("int").alias("store_id"))
        .join(product_stations(product_factors), ["store_id", "product_id"])
        .drop("product_id")
    )
    price = day.filter(
        (F.col("event_type") == rules.sale_type) & (F.col("product_id") == rules.price_section_product)
    ).select(*TXN_CARRIED, F.col("line_number").cast("int").alias("store_id"))
    price_crew = (
        crew.filter(F.col("station_id").isin(*rules.price_section_stations))
        .select("store_id", "work_date", "employee_id")
        .distinct()
    )
    return (
        _credit(by_station, crew, ["store_id", "station_id", "work_date"])
        .unionByName(_credit(price, price_crew, ["store_id", "work_date"]))
        .distinct()
    )


def flag_undistributed(
    txns: DataFrame,
    product_factors: DataFrame,
    undistributed_roster: DataFrame,
    span: Span,
    rules: Rules = RULES,
) -> DataFrame:
    """The span's sales, transfers and price-section rows of any kind with
    ``is_undistributed``: a station of a sale's or transfer's product, or for the
    price-section product one of its own stations, is on the undistributed roster
    of the store on any date."""
    sold = F.col("event_type").isin(rules.sale_type, rules.transfer_type)
    priced = F.coalesce(F.col("product_id") == rules.price_section_product, F.lit(False))
    store = F.col("line_number").try_cast("int").alias("store_id")
    facts = txns.filter(in_span("txn_date", span) & (sold | priced)).select(
        "txn_id", "txn_date", store, "product_id", sold.alias("_sold"), priced.alias("_priced")
    )
    stations = undistributed_roster.select("store_id", "station_id").distinct()
    # Products and stores that are flagged, one row each: the facts are joined once.
    products = product_stations(product_factors).join(stations, ["store_id", "station_id"], "left_semi")
    by_product = products.select("store_id", "product_id").distinct().withColumn("_station", F.lit(True))
    price_stores = stations.filter(F.col("station_id").isin(*rules.price_section_stations))
    by_store = price_stores.select("store_id").distinct().withColumn("_price", F.lit(True))
    hit = (F.col("_sold") & F.col("_station").isNotNull()) | (F.col("_priced") & F.col("_price").isNotNull())
    return (
        facts.join(by_product, ["store_id", "product_id"], "left")
        .join(by_store, "store_id", "left")
        .select("txn_id", "txn_date", "store_id", "product_id", hit.alias("is_undistributed"))
    )
