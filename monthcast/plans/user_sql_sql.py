"""Reference SQL (DuckDB) for the forecast from a query's own columns, at its default arguments."""

from __future__ import annotations

from monthcast.plans.sql_parts import REVENUE, RUN_DAY, composite, forecast_sql, money

_SPEND = " + ".join(f"({composite(m)})" for m in ("CLICK_COST", "CALL_COST", "LEAD_COST"))
_PANEL = f"""SELECT *, SALES - SPEND AS MARGIN FROM (
    SELECT CREATED_DAY, media_channel AS CHANNEL, {money(REVENUE)} AS SALES, {money(_SPEND)} AS SPEND FROM fact_rows GROUP BY ALL
)"""

# Every check passes on the day this states: a week before the newest load.
FORECAST_FROM_USER_SQL_SQL = forecast_sql(["CHANNEL"], ["SALES", "SPEND", "MARGIN"], segment=False, as_of=f"({RUN_DAY} - 7)", panel=_PANEL)
