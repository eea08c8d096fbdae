"""Impact metrics and report formatting.

The programme reports what filing online saves citizens compared with visiting
an office: trips, out-of-pocket cost, hours, paper, water, CO2, trees,
kilometres and electricity.  The per-application rates are parameters; the
defaults are the programme's published rates.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from permitflow.functions.columns import col_


@dataclass(frozen=True)
class ImpactRates:
    """Per-application saving rates (defaults: the programme's published values)."""
    visits: int = 2                 # office trips avoided
    cost_male: int = 2500           # out-of-pocket cost avoided, male applicant (PKR)
    cost_other: int = 4000          # out-of-pocket cost avoided, any other applicant (PKR)
    hours: int = 24                 # hours saved
    paper: int = 3                  # sheets of paper saved
    water_per_paper: int = 30       # litres of water per sheet (3 x 10)
    co2_per_paper: float = 0.005    # kg CO2 per sheet
    co2_per_hour: float = 0.475     # kg CO2 per hour of travel
    sheets_per_tree: int = 8333     # sheets of paper per tree
    km: int = 30                    # kilometres not driven
    kwh: float = 0.1                # electricity saved (kWh)
    flat_cost: int = 2500           # flat per-application saving of the district table
    revenue_per_app: int = 930      # revenue per application when a district has none


DEFAULT_RATES = ImpactRates()


def impact_columns(n: str | Column, m: str | Column | None = None,
                   rates: ImpactRates = DEFAULT_RATES, round_places: int | None = 2,
                   flat_cost: bool = False) -> dict[str, Column]:
    """The nine impact metrics of ``n`` applications, ``m`` of them by male applicants.

    ``out_of_pocket`` prices male applications at ``cost_male`` and all others
    at ``cost_other``; with ``flat_cost`` every application saves ``flat_cost``.
    Counts stay ``bigint``; the fractional metrics are rounded half-up to
    ``round_places`` unless it is ``None``.
    """
    n = col_(n).cast("long")
    if flat_cost:
        oop = n * F.lit(rates.flat_cost)
    else:
        m = col_(m).cast("long")
        oop = m * F.lit(rates.cost_male) + (n - m) * F.lit(rates.cost_other)
    paper = n * F.lit(rates.paper)
    hours = n * F.lit(rates.hours)
    co2 = (paper * F.lit(rates.co2_per_paper) + hours * F.lit(rates.co2_per_hour)) / F.lit(1000.0)
    trees = paper / F.lit(float(rates.sheets_per_tree))
    kwh = n * F.lit(rates.kwh)
    rnd = (lambda c: F.round(c, round_places)) if round_places is not None else (lambda c: c)
    return {
        "out_of_pocket": oop.cast("long"),
        "visits": (n * F.lit(rates.visits)).cast("long"),
        "hours_saved": hours.cast("long"),
        "paper_saved": paper.cast("long"),
        "water_saved": (paper * F.lit(rates.water_per_paper)).cast("long"),
        "co2_saved": rnd(co2).cast("double"),
        "trees_saved": rnd(trees).cast("double"),
        "km_saved": (n * F.lit(rates.km)).cast("long"),
        "kwh_saved": rnd(kwh).cast("double"),
    }


def _scaled_text(value: Column, exponent: int, places: int, suffix: str) -> Column:
    """``value / 10**exponent`` rounded half-up to ``places``, as text.

    Multiplying a decimal(28,2) by an exact power of ten stays within 38
    digits, so no intermediate rounding happens before the final one (a
    decimal division would first round to 6 places)."""
    shift = F.lit(Decimal(1).scaleb(-exponent))
    scaled = F.round(value.cast("decimal(28,2)") * shift, places).cast(f"decimal(38,{places})")
    return F.concat(scaled.cast("string"), F.lit(suffix))


def money_text(value: str | Column, currency: str = "PKR ") -> Column:
    """'PKR 1.23B' from a billion up, else 'PKR 45.6M'; half away from zero."""
    v = col_(value)
    return F.concat(
        F.lit(currency),
        F.when(v >= F.lit(1_000_000_000), _scaled_text(v, 9, 2, "B"))
        .otherwise(_scaled_text(v, 6, 1, "M")),
    )


def quantity_text(value: str | Column, unit: str) -> Column:
    """'1.23M hrs' from a million up, else comma-grouped digits: '12,345 hrs'."""
    v = col_(value)
    return (F.when(v >= F.lit(1_000_000), _scaled_text(v, 6, 2, f"M {unit}"))
            .otherwise(F.concat(F.format_number(F.round(v.cast("double"), 0), 0), F.lit(f" {unit}"))))


def rescale(value: str | Column, new_total: str | Column, old_total: str | Column) -> Column:
    """``round(value × new_total / old_total)`` half-up, NULL when ``old_total`` is 0."""
    ratio = F.try_divide(col_(new_total).cast("double"), col_(old_total).cast("double"))
    return F.floor(col_(value).cast("double") * ratio + F.lit(0.5)).cast("long")
