"""Reference SQL (DuckDB) for the jobs in ``plans.gate``, at their default arguments."""

from __future__ import annotations

from monthcast.functions.measures import PANEL_MEASURES
from monthcast.plans.checks_sql import _grade
from monthcast.plans.sql_parts import CALENDAR_CTE, RUN_DAY, composite, fact_rows, money_total, panel_select, unpivot_measures

_STATUS, _VALUE = _grade("L", "d", "coalesce(n, 0) > 0")

GATE_SHORTFALL_BY_CAMPAIGN_SQL = f"""WITH fact_rows AS ({fact_rows(RUN_DAY)}),
panel AS ({panel_select(["CAMPAIGN_ID"], PANEL_MEASURES)}),
a AS (SELECT max(CREATED_DAY) AS T FROM panel),
{CALENDAR_CTE},
long AS ({unpivot_measures("panel", ["CREATED_DAY", "CAMPAIGN_ID"])}),
v AS (
    SELECT l.CREATED_DAY AS DAY, l.CAMPAIGN_ID, l.MEASURE, l.VALUE / coalesce(c.SOFTENER, 1.0) AS V
    FROM long l LEFT JOIN cal c ON c.DAY_DATE = l.CREATED_DAY
),
tot AS (SELECT DAY, MEASURE, sum(V) AS TOTAL FROM v GROUP BY DAY, MEASURE),
latest AS (SELECT MEASURE, TOTAL AS L FROM tot, a WHERE DAY = T),
base AS (
    SELECT t.MEASURE, t.DAY AS BASELINE_DAY, L, TOTAL - L AS d, 1 AS n
    FROM tot t JOIN latest USING (MEASURE), a
    WHERE t.DAY < T AND isodow(t.DAY) = isodow(T) AND TOTAL - L > 0
    QUALIFY row_number() OVER (PARTITION BY t.MEASURE ORDER BY TOTAL - L, t.DAY DESC) = 1
),
short AS (SELECT * FROM base WHERE {_STATUS} <> 'PASS'),
sides AS (
    SELECT s.MEASURE, v.CAMPAIGN_ID, s.BASELINE_DAY, s.d,
           coalesce(sum(V) FILTER (WHERE v.DAY = s.BASELINE_DAY), 0.0) AS BASELINE_VALUE,
           coalesce(sum(V) FILTER (WHERE v.DAY = T), 0.0) AS LATEST_VALUE
    FROM short s JOIN v USING (MEASURE), a WHERE v.DAY IN (s.BASELINE_DAY, T)
    GROUP BY ALL
)
SELECT MEASURE, CAMPAIGN_ID, BASELINE_DAY, BASELINE_VALUE, LATEST_VALUE, BASELINE_VALUE - LATEST_VALUE AS MISSING,
       (BASELINE_VALUE - LATEST_VALUE) / d AS SHARE
FROM sides"""

_SEEN = f"loaded_at < timezone('UTC', CAST(RUN_DAY AS TIMESTAMP) + INTERVAL 6 HOUR)"
_TOTALS = ", ".join(f"{money_total(composite(m))} AS {m}" for m in PANEL_MEASURES)

COMPLETENESS_GATE_REPLAY_SQL = f"""WITH fact_rows AS ({fact_rows(None)}),
{CALENDAR_CTE},
runs AS (
    SELECT CAST(unnest(generate_series(CAST(min(CREATED_DAY) AS TIMESTAMP), CAST({RUN_DAY} AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS RUN_DAY
    FROM fact_rows
),
seen AS (
    SELECT RUN_DAY, CREATED_DAY AS DAY, {_TOTALS}
    FROM runs JOIN fact_rows ON CREATED_DAY BETWEEN RUN_DAY - 32 AND RUN_DAY - 1 AND {_SEEN}
    GROUP BY ALL
),
long AS ({unpivot_measures("seen", ["RUN_DAY", "DAY"])}),
scaled AS (SELECT l.*, VALUE / coalesce(SOFTENER, 1.0) AS V, max(DAY) OVER (PARTITION BY RUN_DAY) AS T FROM long l LEFT JOIN cal ON DAY_DATE = DAY),
latest AS (SELECT RUN_DAY, MEASURE, T, VALUE, V AS L FROM scaled WHERE DAY = T),
stats AS (
    SELECT l.*, count(b.V) AS n, min(CASE WHEN b.V - L > 0 THEN b.V - L END) AS d
    FROM latest l LEFT JOIN scaled b
    ON b.RUN_DAY = l.RUN_DAY AND b.MEASURE = l.MEASURE AND b.DAY < l.T AND isodow(b.DAY) = isodow(l.T)
    GROUP BY ALL
),
final AS (SELECT CREATED_DAY, {_TOTALS} FROM fact_rows GROUP BY ALL),
final_long AS ({unpivot_measures("final", ["CREATED_DAY"], "FINAL_TOTAL")})
SELECT RUN_DAY, s.MEASURE, T AS ANCHOR, {_STATUS} AS STATUS, {_VALUE} AS SHORTFALL, VALUE AS LOADED_TOTAL, FINAL_TOTAL,
       CASE WHEN FINAL_TOTAL <> 0 THEN VALUE / FINAL_TOTAL END AS LOADED_SHARE
FROM stats s JOIN final_long f ON f.CREATED_DAY = T AND f.MEASURE = s.MEASURE"""
