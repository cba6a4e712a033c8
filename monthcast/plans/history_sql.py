"""Reference SQL (DuckDB) for the jobs in ``plans.history``, at their default arguments."""

from __future__ import annotations

from monthcast.functions.measures import PANEL_MEASURES
from monthcast.plans.sql_parts import (
    CALENDAR_CTE,
    CLEAN_CHANNEL,
    CLEAN_VERTICAL,
    REVENUE,
    composite,
    fact_rows,
    money,
    money_total,
    panel_select,
    unpivot_measures,
    utc_day,
    valid_day,
    with_forecast,
)

_MEASURES = ", ".join(PANEL_MEASURES)

FULL_HISTORY_PANEL_SQL = f"""WITH fact_rows AS ({fact_rows(None, segment=False)}),
panel AS ({panel_select(["VERTICAL", "MEDIA_CHANNEL"], PANEL_MEASURES)})
SELECT CREATED_DAY, VERTICAL, MEDIA_CHANNEL, {_MEASURES} FROM panel"""

DAILY_MEASURE_TOTALS_SQL = f"""WITH fact_rows AS ({fact_rows(None)})
SELECT CREATED_DAY AS DAY, count(*) AS ROWS, {", ".join(f"{money_total(composite(m))} AS {m}" for m in PANEL_MEASURES)}
FROM fact_rows GROUP BY CREATED_DAY"""

HOLIDAY_NORMALIZED_HISTORY_SQL = f"""WITH fact_rows AS ({fact_rows(None)}),
panel AS ({panel_select(["VERTICAL", "MEDIA_CHANNEL"], PANEL_MEASURES)}),
{CALENDAR_CTE}
SELECT p.CREATED_DAY, p.VERTICAL, p.MEDIA_CHANNEL,
       {", ".join(f"p.{m} / coalesce(c.SOFTENER, 1.0) AS {m}" for m in PANEL_MEASURES)},
       coalesce(c.SOFTENER, 1.0) AS FACTOR
FROM panel p LEFT JOIN cal c ON c.DAY_DATE = p.CREATED_DAY"""

LABEL_CLEANING_AUDIT_SQL = f"""SELECT 'vertical' AS "COLUMN", vertical AS RAW_VALUE, {CLEAN_VERTICAL} AS CLEAN_VALUE,
       count(*) AS ROWS, coalesce(contains(vertical, 'Insurance'), false) AS IN_SEGMENT
FROM exec_report GROUP BY vertical
UNION ALL
SELECT 'media_channel', media_channel, {CLEAN_CHANNEL}, count(*), CAST(NULL AS BOOLEAN)
FROM exec_report GROUP BY media_channel"""

GAP_DAYS_REPORT_SQL = f"""WITH d AS (SELECT DISTINCT {valid_day()} AS DAY FROM exec_report),
b AS (SELECT min(DAY) AS f, max(DAY) AS l FROM d),
s AS (SELECT CAST(g AS DATE) AS DAY FROM b, generate_series(CAST(b.f AS TIMESTAMP), CAST(b.l AS TIMESTAMP), INTERVAL 1 DAY) t(g))
SELECT DAY, CAST(isodow(DAY) - 1 AS INTEGER) AS WEEKDAY FROM s
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.DAY = s.DAY)"""

LATE_ARRIVAL_PROFILE_SQL = f"""WITH r AS (
    SELECT {valid_day()} AS DAY, {utc_day("loaded_at")} - {valid_day()} AS LAG FROM exec_report
)
SELECT DAY, count(*) AS ROWS,
       count(*) FILTER (WHERE LAG <= 1) / count(*) AS LOADED_BY_1,
       count(*) FILTER (WHERE LAG <= 3) / count(*) AS LOADED_BY_3,
       count(*) FILTER (WHERE LAG <= 7) / count(*) AS LOADED_BY_7,
       CAST(max(LAG) AS INTEGER) AS MAX_LAG_DAYS
FROM r WHERE DAY IS NOT NULL GROUP BY DAY"""

ESTIMATE_HOLIDAY_FACTORS_SQL = f"""WITH fact_rows AS ({fact_rows(None)}),
{CALENDAR_CTE},
daily AS (SELECT CREATED_DAY AS DAY, {money_total(REVENUE)} AS R FROM fact_rows GROUP BY CREATED_DAY),
bounds AS (SELECT min({valid_day()}) AS f, max({valid_day()}) AS l FROM exec_report),
hol AS (SELECT DAY_DATE AS DAY, SOFTENER AS CALENDAR_FACTOR FROM cal, bounds WHERE DAY_DATE BETWEEN bounds.f AND bounds.l),
refs AS (
    SELECT h.DAY, d.R FROM hol h JOIN daily d ON d.DAY IN (h.DAY - 14, h.DAY - 7, h.DAY + 7, h.DAY + 14)
    WHERE d.DAY NOT IN (SELECT DAY_DATE FROM cal)
),
rs AS (SELECT DAY, count(*) AS N, {money("R")} AS S FROM refs GROUP BY DAY)
SELECT h.DAY, h.CALENDAR_FACTOR,
       CASE WHEN d.R IS NOT NULL AND rs.N > 0 AND rs.S / rs.N <> 0 THEN d.R / (rs.S / rs.N) END AS OBSERVED_FACTOR,
       CAST(coalesce(rs.N, 0) AS INTEGER) AS REFERENCE_DAYS
FROM hol h LEFT JOIN rs ON rs.DAY = h.DAY LEFT JOIN daily d ON d.DAY = h.DAY"""

_TARGETS = f"""SELECT target_month AS TARGET_MONTH, vertical AS VERTICAL,
           {", ".join(f"{money(m.lower())} AS {m}" for m in PANEL_MEASURES)}
    FROM (SELECT DISTINCT * FROM vertical_targets) GROUP BY target_month, vertical"""

MONTHLY_TARGET_ATTAINMENT_SQL = f"""WITH t AS ({_TARGETS}),
fact_rows AS ({fact_rows(None)}),
act AS (
    SELECT strftime(CREATED_DAY, '%Y-%m') AS TARGET_MONTH, {CLEAN_VERTICAL} AS VERTICAL,
           {", ".join(f"{money_total(composite(m))} AS {m}" for m in PANEL_MEASURES)}
    FROM fact_rows GROUP BY ALL
),
tl AS ({unpivot_measures("t", ["TARGET_MONTH", "VERTICAL"], "TARGET")}),
al AS ({unpivot_measures("act", ["TARGET_MONTH", "VERTICAL"], "ACTUAL")})
SELECT tl.TARGET_MONTH, tl.VERTICAL, tl.MEASURE, coalesce(al.ACTUAL, 0.0) AS ACTUAL, tl.TARGET,
       CASE WHEN tl.TARGET IS NOT NULL AND tl.TARGET <> 0 THEN coalesce(al.ACTUAL, 0.0) / tl.TARGET END AS RATIO
FROM tl LEFT JOIN al ON al.TARGET_MONTH = tl.TARGET_MONTH AND al.VERTICAL = tl.VERTICAL AND al.MEASURE = tl.MEASURE"""

RECONCILE_VERTICAL_TARGETS_SQL = with_forecast(
    f""", proj AS (
    SELECT VERTICAL, {", ".join(f"{money_total(m)} AS {m}" for m in PANEL_MEASURES)}
    FROM forecast_rows WHERE VERTICAL IS NOT NULL GROUP BY VERTICAL
),
a AS (SELECT max(DAY_DATE) FILTER (WHERE RECORD_TYPE = 'Actual') AS T FROM forecast_rows),
t AS ({_TARGETS}),
ctl AS (SELECT t.* EXCLUDE (TARGET_MONTH) FROM t, a WHERE t.TARGET_MONTH = strftime(a.T, '%Y-%m')),
pl AS ({unpivot_measures("proj", ["VERTICAL"], "PROJECTED")}),
cl AS ({unpivot_measures("ctl", ["VERTICAL"], "CONTROL")})
SELECT coalesce(pl.VERTICAL, cl.VERTICAL) AS VERTICAL, coalesce(pl.MEASURE, cl.MEASURE) AS MEASURE,
       pl.PROJECTED, cl.CONTROL, round_even(pl.PROJECTED, -1) AS PROJECTED_R10, round_even(cl.CONTROL, -1) AS CONTROL_R10,
       round_even(pl.PROJECTED, -1) IS NOT DISTINCT FROM round_even(cl.CONTROL, -1) AS MATCH
FROM pl FULL OUTER JOIN cl ON pl.VERTICAL = cl.VERTICAL AND pl.MEASURE = cl.MEASURE"""
)

_BACKTEST_LONG = " UNION ALL ".join(
    f"SELECT VERTICAL, WEEKS_AHEAD, '{m}' AS MEASURE, S_{m} * SCALE AS F, {m} AS A FROM pairs" for m in PANEL_MEASURES
)
WEEKDAY_REPEAT_BACKTEST_SQL = f"""WITH fact_rows AS ({fact_rows(None)}),
{CALENDAR_CTE},
panel AS ({panel_select(["VERTICAL"], PANEL_MEASURES)}),
pairs AS (
    SELECT t.*, k.w AS WEEKS_AHEAD, {", ".join(f"s.{m} AS S_{m}" for m in PANEL_MEASURES)},
           coalesce(ht.SOFTENER, 1.0) / coalesce(hs.SOFTENER, 1.0) AS SCALE
    FROM panel t CROSS JOIN (VALUES (1), (2), (3), (4)) k(w)
    JOIN panel s ON s.VERTICAL = t.VERTICAL AND s.CREATED_DAY = t.CREATED_DAY - 7 * k.w
    LEFT JOIN cal ht ON ht.DAY_DATE = t.CREATED_DAY
    LEFT JOIN cal hs ON hs.DAY_DATE = s.CREATED_DAY
),
long AS ({_BACKTEST_LONG}),
g AS (SELECT VERTICAL, MEASURE, CAST(WEEKS_AHEAD AS INTEGER) AS WEEKS_AHEAD, count(*) AS N,
             {money_total("A")} AS ACTUAL_SUM, {money_total("F")} AS FORECAST_SUM,
             {money_total("abs(F - A)")} AS ABS_ERROR_SUM, {money_total("abs(A)")} AS ABS_ACTUAL
      FROM long GROUP BY VERTICAL, MEASURE, WEEKS_AHEAD)
SELECT VERTICAL, MEASURE, WEEKS_AHEAD, N, ACTUAL_SUM, FORECAST_SUM, ABS_ERROR_SUM,
       CASE WHEN ABS_ACTUAL <> 0 THEN ABS_ERROR_SUM / ABS_ACTUAL END AS WAPE
FROM g"""

PROJECTED_TARGET_ATTAINMENT_SQL = with_forecast(
    f""", proj AS (
    SELECT VERTICAL, {", ".join(f"{money_total(m)} AS {m}" for m in PANEL_MEASURES)}
    FROM forecast_rows WHERE VERTICAL IS NOT NULL GROUP BY VERTICAL
),
a AS (SELECT max(DAY_DATE) FILTER (WHERE RECORD_TYPE = 'Actual') AS T FROM forecast_rows),
t AS ({_TARGETS}),
ctl AS (SELECT t.* FROM t, a WHERE t.TARGET_MONTH = strftime(a.T, '%Y-%m')),
pl AS ({unpivot_measures("proj", ["VERTICAL"], "PROJECTED")}),
cl AS ({unpivot_measures("ctl", ["TARGET_MONTH", "VERTICAL"], "TARGET")})
SELECT cl.TARGET_MONTH, cl.VERTICAL, cl.MEASURE, coalesce(pl.PROJECTED, 0.0) AS PROJECTED, cl.TARGET,
       CASE WHEN cl.TARGET IS NOT NULL AND cl.TARGET <> 0 THEN coalesce(pl.PROJECTED, 0.0) / cl.TARGET END AS RATIO,
       cl.TARGET - coalesce(pl.PROJECTED, 0.0) AS GAP
FROM cl LEFT JOIN pl ON pl.VERTICAL = cl.VERTICAL AND pl.MEASURE = cl.MEASURE"""
)
