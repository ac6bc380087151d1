"""Rule constants and run defaults.

The values here are business settings of the incentive scheme: event type
names, earning groups and codes, roster status sets and station sets. They
live in one frozen object so that a job can be run with another set of
rules without touching operator code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Marker date meaning "not removed" / "still open" on versioned rows.
OPEN_DATE = dt.date(2200, 1, 1)

# Codes the tables use: calendar period types, the description of week
# periods, and the operations of the production-control change feed.
DAY_PERIOD = "day"
WEEK_PERIOD = "week"
WEEK_DESCRIPTION = "SEM"
INSERT_OP = "I"
UPDATE_OP = "U"


@dataclass(frozen=True)
class Rules:
    # Processing unit whose facts are credited and replaced.
    unit_id: int = 4503599627370497
    # Tenant written on transactions the jobs create.
    tenant: str = "RT07"

    # Event type names of the fact table: sale, production, transfer,
    # shrinkage reading and campaign indicator.
    sale_type: str = "VENTA DIARIA"
    production_type: str = "PRODUCCION DIARIA"
    transfer_type: str = "TRANSFERENCIA DIARIA"
    shrinkage_type: str = "MERMA"
    indicator_type: str = "INDICADORES DE EVENTO"

    # Roster statuses: active rows share the crew pool, undistributed rows
    # are balanced separately, absent rows in the zeroed set lose their share.
    active_statuses: tuple[str, ...] = ("0", "2", "4")
    undistributed_statuses: tuple[str, ...] = ("5", "7", "9")
    zeroed_statuses: tuple[str, ...] = ("0", "1", "2", "3", "4")
    new_row_status: str = "0"

    # Clock-feed action of readings that are loaded into the punch history
    # (matched exactly, case and spaces included).
    insert_action: str = "INSERTAR"

    # Employee ids of vacancy placeholders contain this letter.
    placeholder_marker: str = "C"

    # Price-section product, credited at fixed stations.
    price_section_product: str = "9999999908026"
    price_section_stations: tuple[int, ...] = (1, 3, 4)

    # Stations that make campaign products.
    campaign_stations: tuple[int, ...] = (1, 3)

    # Commission earning groups sent to payroll.
    earning_groups: tuple[str, ...] = (
        "COMISION_ROJA",
        "COMISION_AZUL",
        "COMISION_EXPRESS",
        "COMISION_CITYCLUB",
    )

    # Earning codes by payroll rule: amount only; amount and units;
    # units sent as the amount (positive values only).
    amount_codes: tuple[str, ...] = ("P0139", "P0162", "P0316")
    unit_codes: tuple[str, ...] = ("P0161", "P0163")
    swapped_codes: tuple[str, ...] = ("P0167", "P0168", "P0177")
    # How money and units on payroll lines are reduced to two decimals: truncated
    # toward zero, or rounded to the nearest with halves away from zero.
    half_up: bool = False
    # Code of undistributed sales lines.
    undistributed_code: str = "P0166"

    # Day labels, in the order the rules are tried: holiday, rest day,
    # vacation, disability, absence, not applicable, attendance.
    holiday_label: str = "FESTIVO"
    rest_label: str = "DESCANSO"
    vacation_label: str = "VACACIONES"
    disability_label: str = "INCAPACIDAD"
    absence_label: str = "FALTA"
    not_applicable_label: str = "NO APLICA"
    attendance_label: str = "ASISTENCIA"
    # Leave types that mean vacation and disability.
    vacation_leave: int = 1
    disability_leave: int = 2

    # Payroll action labels of the production-control history.
    created_action: str = "CREACIÓN"
    updated_action: str = "ACTUALIZACIÓN"

    # File name prefixes of the three extracts.
    load_prefix: str = "CARGAINC"
    cancel_prefix: str = "CANCELAINC"
    no_plan_prefix: str = "DATASPLAN"

    @property
    def payroll_codes(self) -> tuple[str, ...]:
        return self.amount_codes + self.unit_codes + self.swapped_codes


RULES = Rules()


@dataclass(frozen=True)
class Span:
    """Inclusive range of business dates a job covers."""

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(f"span ends before it starts: {self.start}..{self.end}")

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1


def span_of(days: dt.date | Span) -> Span:
    """A single day as a span; a span as it is."""
    return days if isinstance(days, Span) else Span(days, days)


# The quarter the fact tables cover; jobs take it as their default span.
DEFAULT_SPAN = Span(dt.date(2024, 1, 1), dt.date(2024, 3, 31))
