"""Readers for the input tables.

Each table has a declared schema; reading with it fails fast on a drifted
file instead of letting a changed type travel through the jobs. The clock
feed is declared as text, as it arrives from the store clocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_D = T.DateType()
_TS = T.TimestampNTZType()
_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_MEASURE = T.DecimalType(25, 10)

_CONTROL_ROW = T.StructType(
    [
        T.StructField("company_id", _S),
        T.StructField("store_id", _I),
        T.StructField("station_id", _I),
        T.StructField("production_date", _D),
        T.StructField("status", _S),
        T.StructField("created_date", _TS),
        T.StructField("modified_date", _TS),
        T.StructField("created_by", _S),
        T.StructField("modified_by", _S),
    ]
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "periods": _schema(
        ("period_id", _L), ("period_type", _S), ("name", _S), ("description", _S),
        ("start_date", _D), ("end_date", _D), ("removed_date", _D),
    ),
    "role_shares": _schema(
        ("store_id", _I), ("station_id", _I), ("role_id", _S),
        ("share", T.DecimalType(10, 5)), ("layout_id", _I),
    ),
    "positions": _schema(
        ("position_id", _L), ("employee_id", _S), ("store_code", _S), ("store_id", _I),
        ("role_id", _S), ("payee_id", _S), ("title_id", _L), ("plan_id", _L),
        ("start_date", _D), ("end_date", _D), ("is_last", T.BooleanType()),
        ("removed_date", _D),
    ),
    # All text except the arrival time: the feed is parsed and validated later.
    "punch_feed": _schema(
        ("store", _S), ("employee", _S), ("day", _S), ("reading_type", _S),
        ("shift", _S), ("action", _S), ("received_at", _TS),
    ),
    "rest_days": _schema(("store_id", _I), ("employee_id", _S), ("rest_date", _D)),
    "holidays": _schema(("store_id", _I), ("holiday_date", _D), ("description", _S)),
    "leaves": _schema(
        ("employee_id", _S), ("leave_type", _I), ("start_date", _D), ("end_date", _D),
    ),
    "product_factors": _schema(
        ("store_id", _I), ("product_id", _S), ("station_id", _I), ("factor", _MEASURE),
        ("start_date", _D), ("end_date", _D),
    ),
    "campaigns": _schema(
        ("store_id", _I), ("product_id", _S), ("production_start_date", _D),
        ("production_end_date", _D), ("sales_start_date", _D), ("sales_end_date", _D),
        ("campaign_name", _S),
    ),
    "txns": _schema(
        ("txn_id", _L), ("tenant", _S), ("sales_order_id", _L), ("event_type", _S),
        ("txn_date", _D), ("line_number", _L), ("subline_number", _L), ("product_id", _S),
        ("product_name", _S), ("value", _MEASURE), ("station_id", _S), ("store_code", _S),
        ("target", _MEASURE), ("unit_id", _L), ("modified_at", _TS),
    ),
    "deposits": _schema(
        ("deposit_id", _L), ("position_id", _L), ("period_id", _L), ("run_id", _L),
        ("code", _S), ("earning_group", _S), ("value", _MEASURE), ("units", _MEASURE),
        ("new_hire", _MEASURE), ("eligibility", _MEASURE),
    ),
    "control_changes": _schema(
        ("seq", _L), ("op", _S), ("changed_at", _TS),
        ("before", _CONTROL_ROW), ("after", _CONTROL_ROW),
    ),
    "sales_orders": _schema(
        ("sales_order_id", _L), ("product_id", _S), ("unit_id", _L), ("removed_date", _D),
    ),
    "runs": _schema(
        ("run_id", _L), ("period_id", _L), ("user_id", _S), ("started_at", _TS),
        ("user_emails", T.ArrayType(_schema(("email", _S), ("removed_date", _D)))),
        ("codes", T.ArrayType(_schema(("code", _S), ("description", _S), ("removed_date", _D)))),
    ),
    "employee_feed": _schema(
        ("seq", _L), ("employee_id", _S), ("store_id", _I), ("role_id", _S),
        ("role_description", _S), ("payee_id", _S),
    ),
    "roster_statuses": _schema(
        ("change_id", _L), ("store_id", _I), ("station_id", _I), ("work_date", _D),
        ("employee_id", _S), ("status", _S), ("gets_undistributed", T.BooleanType()),
    ),
}

CONTROL_ROW = _CONTROL_ROW


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of the folder ``base`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).txns``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "base"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]
