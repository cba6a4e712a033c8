"""Composite measures and exact money sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Each panel measure and the raw amount columns summed into it; a null part counts as 0.
COMPOSITE_MEASURES = {
    "CLICK_REVENUE": ["sh_click_net_revenue", "sh_cpa_revenue", "cpc_revenue", "dtsp_revenue"],
    "CLICK_COST": ["sh_click_qs_media_cost", "sh_cpa_media_cost", "ppc_cost", "cpc_commission", "dtsp_commission"],
    "CALL_REVENUE": ["sh_call_net_revenue", "call_center_revenue"],
    "CALL_COST": ["sh_call_qs_media_cost", "call_center_commission"],
    "LEAD_REVENUE": ["ld_rit_revenue"],
    "LEAD_COST": ["ld_commission"],
}

# Output order of the six panel measures.
PANEL_MEASURES = ["CALL_COST", "CALL_REVENUE", "CLICK_COST", "CLICK_REVENUE", "LEAD_COST", "LEAD_REVENUE"]

# Revenue of a fact row: the three revenue measures together.
REVENUE_MEASURES = ["CLICK_REVENUE", "CALL_REVENUE", "LEAD_REVENUE"]

# Money is summed in this decimal type. A decimal sum is exact, so totals do not depend on
# partitioning or task order and a rerun reproduces its snapshot bit for bit. Values keep
# eight decimal places; the unscaled value stays in a long up to 1e10 of currency.
MONEY = DecimalType(30, 8)


def composite(name: str) -> Column:
    """Row-wise sum of a measure's parts, left to right, null parts counting 0."""
    parts = [F.coalesce(F.col(c), F.lit(0.0)) for c in COMPOSITE_MEASURES[name]]
    out = parts[0]
    for p in parts[1:]:
        out = out + p
    return out


def revenue() -> Column:
    """CLICK_REVENUE + CALL_REVENUE + LEAD_REVENUE of a fact row."""
    r = [composite(m) for m in REVENUE_MEASURES]
    return r[0] + r[1] + r[2]


def money_sum(col: Column) -> Column:
    """Exact, order-independent sum of a double column, returned as double; null when no input."""
    return F.sum(col.cast(MONEY)).cast("double")


def value_sum(col: Column) -> Column:
    """Order-independent sum of derived values (scaled forecasts, differences, means), which may have
    more decimal places than money: eighteen are kept."""
    return F.sum(col.cast(DecimalType(38, 18))).cast("double")


def value_total(col: Column) -> Column:
    """Like ``value_sum`` but 0 instead of null over an empty or all-null input."""
    return F.coalesce(value_sum(col), F.lit(0.0))


def money_total(col: Column) -> Column:
    """Like ``money_sum`` but 0 instead of null over an empty or all-null input."""
    return F.coalesce(money_sum(col), F.lit(0.0))
