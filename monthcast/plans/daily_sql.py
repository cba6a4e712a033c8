"""Reference SQL (DuckDB) for the jobs in ``plans.daily``, at their default arguments."""

from __future__ import annotations

from monthcast.functions.measures import PANEL_MEASURES
from monthcast.plans.sql_parts import (
    CALENDAR_CTE,
    REVENUE,
    RUN_DAY,
    fact_rows,
    forecast_sql,
    money_total,
    panel_select,
    unpivot_measures,
    with_forecast,
)

MEASURE_LIST = ", ".join(PANEL_MEASURES)

INSURANCE_EXTRACT_PANEL_SQL = f"""WITH fact_rows AS ({fact_rows(RUN_DAY)}),
panel AS ({panel_select(["VERTICAL", "MEDIA_CHANNEL"], PANEL_MEASURES)})
SELECT CREATED_DAY, VERTICAL, MEDIA_CHANNEL, {MEASURE_LIST} FROM panel
ORDER BY VERTICAL, MEDIA_CHANNEL, CREATED_DAY"""

# A run a week before the newest load day, on the rows loaded before 06:00 UTC that day.
_PAST_RUN = f"({RUN_DAY} - 7)"
_PAST_SOURCE = (
    f"(SELECT * FROM exec_report WHERE loaded_at < timezone('UTC', CAST({_PAST_RUN} AS TIMESTAMP) + INTERVAL 6 HOUR))"
)
POINT_IN_TIME_EXTRACT_SQL = f"""WITH fact_rows AS ({fact_rows(_PAST_RUN, source=_PAST_SOURCE)}),
panel AS ({panel_select(["VERTICAL", "MEDIA_CHANNEL"], PANEL_MEASURES)})
SELECT CREATED_DAY, VERTICAL, MEDIA_CHANNEL, {MEASURE_LIST} FROM panel
ORDER BY VERTICAL, MEDIA_CHANNEL, CREATED_DAY"""

MONTH_END_FORECAST_SQL = forecast_sql()
FORECAST_AS_WRITTEN_SQL = forecast_sql(soften_anchor_day=True)
FORECAST_TEXT_DATES_SQL = forecast_sql(text_dates=True)
PLAIN_WEEKLY_REPEAT_SQL = forecast_sql(plain=True)
CAMPAIGN_FORECAST_SQL = forecast_sql(dims=["CAMPAIGN_ID"], measures=["CLICK_REVENUE", "CALL_REVENUE", "LEAD_REVENUE"])
CHANNEL_FORECAST_SQL = forecast_sql(dims=["MEDIA_CHANNEL"], segment=False)
TOTAL_FORECAST_SQL = forecast_sql(dims=[], measures=["LEAD_COST", "LEAD_REVENUE"], window=45)
VERTICAL_FORECAST_SQL = forecast_sql(dims=["VERTICAL"], measures=["CLICK_COST", "CLICK_REVENUE"])
CURRENT_VERSIONS_FORECAST_SQL = forecast_sql(
    source="(SELECT * FROM exec_report QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at DESC) = 1)"
)

MONTH_PROJECTION_SUMMARY_SQL = with_forecast(
    f"""
, long AS ({unpivot_measures("forecast_rows", ["VERTICAL", "MEDIA_CHANNEL", "RECORD_TYPE"])}),
a AS (SELECT max(DAY_DATE) AS T FROM forecast_rows WHERE RECORD_TYPE = 'Actual'),
s AS (
    SELECT VERTICAL, MEDIA_CHANNEL, MEASURE,
           {money_total("CASE WHEN RECORD_TYPE <> 'Forecast' THEN VALUE END")} AS ACTUAL_TO_DATE,
           {money_total("CASE WHEN RECORD_TYPE = 'Forecast' THEN VALUE END")} AS FORECAST_REST
    FROM long GROUP BY VERTICAL, MEDIA_CHANNEL, MEASURE
)
SELECT VERTICAL, MEDIA_CHANNEL, MEASURE, ACTUAL_TO_DATE, FORECAST_REST, ACTUAL_TO_DATE + FORECAST_REST AS PROJECTED_TOTAL,
       a.T AS ANCHOR, CAST(day(a.T) AS INTEGER) AS DAYS_ELAPSED, CAST(last_day(a.T) - a.T AS INTEGER) AS DAYS_LEFT
FROM s, a"""
)

PROJECTED_MONTH_TOTALS_SQL = with_forecast(
    "SELECT VERTICAL, "
    + ", ".join(f"{money_total(m)} AS {m}" for m in PANEL_MEASURES)
    + " FROM forecast_rows WHERE VERTICAL IS NOT NULL GROUP BY VERTICAL"
)

FORECAST_TIME_PARAMS_SQL = f"""WITH fact_rows AS ({fact_rows(RUN_DAY)}),
a AS (SELECT max(CREATED_DAY) AS T FROM fact_rows)
SELECT T AS ANCHOR,
       CASE WHEN T = last_day(T) THEN 'EOM' WHEN day(T) BETWEEN 2 AND 7 THEN 'first_7_days' ELSE 'mid_month' END AS "CASE",
       CAST(day(last_day(T)) AS INTEGER) AS DAYS_IN_MONTH, CAST(day(T) AS INTEGER) AS DAYS_ELAPSED,
       CAST(day(last_day(T)) - day(T) AS INTEGER) AS DAYS_LEFT
FROM a WHERE T IS NOT NULL"""

_ROW_REVENUE = "(CLICK_REVENUE + CALL_REVENUE) + LEAD_REVENUE"
FORECAST_HOLIDAY_EFFECT_SQL = f"""WITH adjusted AS ({forecast_sql()}),
plain AS ({forecast_sql(plain=True)}),
fact_rows AS ({fact_rows(RUN_DAY)}),
a AS (SELECT max(CREATED_DAY) AS T FROM fact_rows),
{CALENDAR_CTE},
spine AS (
    SELECT CAST(a.T + CAST(r.i AS INTEGER) AS DATE) AS DAY_DATE, a.T FROM a, range(1, 32) r(i)
    WHERE a.T IS NOT NULL AND a.T + CAST(r.i AS INTEGER) <= last_day(a.T)
),
src AS (SELECT DAY_DATE, CAST(T - CAST((isodow(T) - isodow(DAY_DATE) + 7) % 7 AS INTEGER) AS DATE) AS SOURCE_DAY FROM spine),
pr AS (SELECT DAY_DATE, {money_total(_ROW_REVENUE)} AS R FROM plain WHERE RECORD_TYPE = 'Forecast' GROUP BY DAY_DATE),
ar AS (SELECT DAY_DATE, {money_total(_ROW_REVENUE)} AS R FROM adjusted WHERE RECORD_TYPE = 'Forecast' GROUP BY DAY_DATE)
SELECT s.DAY_DATE, s.SOURCE_DAY, coalesce(ht.SOFTENER, 1.0) AS TARGET_FACTOR, coalesce(hs.SOFTENER, 1.0) AS SOURCE_FACTOR,
       coalesce(ht.SOFTENER, 1.0) / coalesce(hs.SOFTENER, 1.0) AS SCALE,
       coalesce(pr.R, 0.0) AS PLAIN_REVENUE, coalesce(ar.R, 0.0) AS ADJUSTED_REVENUE
FROM src s
LEFT JOIN cal ht ON ht.DAY_DATE = s.DAY_DATE
LEFT JOIN cal hs ON hs.DAY_DATE = s.SOURCE_DAY
LEFT JOIN pr ON pr.DAY_DATE = s.DAY_DATE
LEFT JOIN ar ON ar.DAY_DATE = s.DAY_DATE"""

TOP_CAMPAIGNS_MONTH_TO_DATE_SQL = f"""WITH fact_rows AS ({fact_rows(RUN_DAY)}),
a AS (SELECT max(CREATED_DAY) AS T FROM fact_rows),
month_rows AS (SELECT f.* FROM fact_rows f, a WHERE year(f.CREATED_DAY) = year(a.T) AND month(f.CREATED_DAY) = month(a.T)),
per_campaign AS (SELECT campaign_id AS CAMPAIGN_ID, {money_total(REVENUE)} AS REVENUE FROM month_rows GROUP BY campaign_id),
total AS (SELECT {money_total(REVENUE)} AS TOTAL FROM month_rows),
ranked AS (
    SELECT CAMPAIGN_ID, REVENUE, CASE WHEN TOTAL <> 0 THEN REVENUE / TOTAL END AS SHARE,
           CAST(rank() OVER (ORDER BY REVENUE DESC) AS INTEGER) AS RANK
    FROM per_campaign, total
)
SELECT * FROM ranked WHERE RANK <= 20"""
