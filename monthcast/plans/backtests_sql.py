"""Reference SQL (DuckDB) for the jobs in ``plans.backtests``, at their default arguments."""

from __future__ import annotations

from monthcast.functions.measures import PANEL_MEASURES
from monthcast.plans.sql_parts import (
    CALENDAR_CTE,
    CLEAN_CHANNEL,
    CLEAN_VERTICAL,
    DIMENSION_SQL,
    REVENUE,
    RUN_DAY,
    composite,
    fact_rows,
    forecast_sql,
    money_total,
    unpivot_measures,
    valid_day,
)

SETTLED = f"({RUN_DAY} - 7)"


def loaded_by(day: str) -> str:
    return f"loaded_at < timezone('UTC', CAST({day} AS TIMESTAMP) + INTERVAL 6 HOUR)"


AS_LOADED = f"(SELECT * FROM exec_report WHERE {loaded_by(SETTLED)})"
_TOTALS = ", ".join(f"{money_total(composite(m))} AS {m}" for m in PANEL_MEASURES)


def _sums(prefix: str = "") -> str:
    return ", ".join(f"sum({prefix}{m}) AS {m}" for m in PANEL_MEASURES)


def every_run(dims: list[str], source: str = "exec_report") -> str:
    """CTEs ending in ``runs_fc``, the forecast of every run day, with its anchor ``T``."""
    keys, nulls = "".join(f", {d}" for d in dims), "".join(f", NULL AS {d}" for d in dims)
    labels = "".join(f", {DIMENSION_SQL[d]} AS {d}" for d in dims)
    scaled = ", ".join(f"{m} * coalesce(ht.SOFTENER, 1.0) / coalesce(hs.SOFTENER, 1.0) AS {m}" for m in PANEL_MEASURES)
    newest = f"(SELECT CAST(timezone('UTC', max(loaded_at)) AS DATE) FROM {source})"
    return f"""fact_rows AS ({fact_rows(None, source=source)}),
{CALENDAR_CTE},
days AS (
    SELECT CAST(unnest(generate_series(CAST(min(CREATED_DAY) AS TIMESTAMP), CAST({newest} AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS RUN_DAY
    FROM fact_rows
),
seen AS (
    SELECT RUN_DAY, CREATED_DAY AS DAY{labels}, {_TOTALS}
    FROM days JOIN fact_rows ON CREATED_DAY BETWEEN RUN_DAY - 32 AND RUN_DAY - 1 AND {loaded_by("RUN_DAY")}
    GROUP BY ALL
),
t AS (SELECT RUN_DAY, max(DAY) AS T FROM seen GROUP BY RUN_DAY),
spine AS (
    SELECT RUN_DAY, T, CAST(T + CAST(i AS INTEGER) AS DATE) AS DAY_DATE, CAST(T - (6 - (i - 1) % 7) AS DATE) AS SRC
    FROM t, (SELECT CAST(range AS INTEGER) AS i FROM range(1, 32)) WHERE T + i <= last_day(T)
),
runs_fc AS (
    SELECT RUN_DAY, T, DAY AS DAY_DATE, 'Actual' AS RECORD_TYPE{keys}, {", ".join(PANEL_MEASURES)}
    FROM seen JOIN t USING (RUN_DAY) WHERE date_trunc('month', DAY) = date_trunc('month', T)
    UNION ALL
    SELECT s.RUN_DAY, T, s.DAY_DATE, 'Forecast'{keys}, {scaled}
    FROM spine s JOIN seen p ON p.RUN_DAY = s.RUN_DAY AND p.DAY = s.SRC
    LEFT JOIN cal ht ON ht.DAY_DATE = s.DAY_DATE LEFT JOIN cal hs ON hs.DAY_DATE = s.SRC
    UNION ALL
    SELECT RUN_DAY, T, DAY_DATE, 'Forecast'{nulls}, {", ".join("0.0" for _ in PANEL_MEASURES)}
    FROM spine s WHERE NOT EXISTS (SELECT 1 FROM seen p WHERE p.RUN_DAY = s.RUN_DAY AND p.DAY = s.SRC)
)"""


WEEKDAY_REPEAT_BACKTEST_BY_ANCHOR_SQL = f"""WITH {every_run(["VERTICAL", "MEDIA_CHANNEL"])},
truth AS (SELECT CREATED_DAY AS DAY_DATE, {CLEAN_VERTICAL} AS VERTICAL, {CLEAN_CHANNEL} AS MEDIA_CHANNEL, {_TOTALS} FROM fact_rows GROUP BY ALL),
f AS ({unpivot_measures("(SELECT * FROM runs_fc WHERE RECORD_TYPE = 'Forecast')", ["RUN_DAY", "DAY_DATE", "VERTICAL", "MEDIA_CHANNEL"], "F")}),
a AS ({unpivot_measures("truth", ["DAY_DATE", "VERTICAL", "MEDIA_CHANNEL"], "A")})
SELECT CAST(DAY_DATE - RUN_DAY AS INTEGER) AS HORIZON, MEASURE, count(*) AS N, sum(F) AS FORECAST_SUM, sum(A) AS ACTUAL_SUM, sum(abs(F - A)) AS ABS_ERROR_SUM,
       CASE WHEN sum(abs(A)) <> 0 THEN sum(abs(F - A)) / sum(abs(A)) END AS WAPE
FROM f JOIN a USING (DAY_DATE, VERTICAL, MEDIA_CHANNEL, MEASURE) GROUP BY ALL"""


def _month_totals(source: str) -> str:
    return f"""{every_run(["VERTICAL"], source)},
ended AS (SELECT * FROM t WHERE last_day(T) <= (SELECT max({valid_day()}) FROM {source})),
projected AS (SELECT RUN_DAY, VERTICAL, {_sums()} FROM runs_fc WHERE VERTICAL IS NOT NULL GROUP BY ALL),
final AS (SELECT date_trunc('month', CREATED_DAY) AS MONTH, {CLEAN_VERTICAL} AS VERTICAL, {_TOTALS} FROM fact_rows GROUP BY ALL),
p AS ({unpivot_measures("projected", ["RUN_DAY", "VERTICAL"], "P")}),
f AS ({unpivot_measures("final", ["MONTH", "VERTICAL"], "F")}),
either AS (
    SELECT RUN_DAY, VERTICAL, MEASURE FROM p
    UNION SELECT RUN_DAY, VERTICAL, MEASURE FROM ended JOIN f ON MONTH = date_trunc('month', T)
),
totals AS (
    SELECT e.RUN_DAY, e.VERTICAL, e.MEASURE, T AS ANCHOR, CAST(last_day(T) - T AS INTEGER) AS DAYS_LEFT,
           coalesce(P, 0.0) AS PROJECTED_TOTAL, coalesce(F, 0.0) AS FINAL_TOTAL
    FROM either e JOIN ended USING (RUN_DAY) LEFT JOIN p USING (RUN_DAY, VERTICAL, MEASURE)
    LEFT JOIN f ON f.MONTH = date_trunc('month', T) AND f.VERTICAL = e.VERTICAL AND f.MEASURE = e.MEASURE
)"""


MONTH_TOTAL_BACKTEST_SQL = f"""WITH {_month_totals("exec_report")}
SELECT *, CASE WHEN FINAL_TOTAL <> 0 THEN PROJECTED_TOTAL / FINAL_TOTAL END AS RATIO FROM totals"""

MONTH_END_FORECAST_RANGE_SQL = f"""WITH {_month_totals(AS_LOADED)},
fc AS ({forecast_sql(source=AS_LOADED, as_of=SETTLED)}),
now AS ({unpivot_measures(f"(SELECT VERTICAL, {_sums()} FROM fc WHERE VERTICAL IS NOT NULL GROUP BY ALL)", ["VERTICAL"], "PROJECTED_TOTAL")}),
anchor AS (SELECT max(DAY_DATE) AS A FROM fc WHERE RECORD_TYPE = 'Actual'),
past AS (
    SELECT VERTICAL, MEASURE, FINAL_TOTAL / PROJECTED_TOTAL AS Q FROM totals, anchor
    WHERE ANCHOR < date_trunc('month', A) AND abs(DAYS_LEFT - (last_day(A) - A)) <= 3 AND PROJECTED_TOTAL > 0
)
SELECT VERTICAL, MEASURE, CAST(any_value(last_day(A) - A) AS INTEGER) AS DAYS_LEFT, any_value(PROJECTED_TOTAL) AS PROJECTED_TOTAL, count(Q) AS CASES,
       {", ".join(f"any_value(PROJECTED_TOTAL) * quantile_cont(Q, {q}) AS {n}" for q, n in ((0.1, "LOW"), (0.5, "MIDDLE"), (0.9, "HIGH")))}
FROM now JOIN anchor ON true LEFT JOIN past USING (VERTICAL, MEASURE) GROUP BY VERTICAL, MEASURE"""


def _part(where: str) -> str:
    total = f"coalesce(sum(S * V) FILTER (WHERE {where}), 0.0)"
    return f"CASE WHEN abs({total}) > 1e-6 THEN {total} ELSE 0.0 END"


PROJECTION_CHANGE_CAUSES_SQL = f"""WITH {every_run(["VERTICAL"])},
pairs AS (
    SELECT n.RUN_DAY, n.T AS T_NEW, o.T AS T_OLD FROM t n JOIN t o ON o.RUN_DAY = n.RUN_DAY - 1
    WHERE date_trunc('month', n.T) = date_trunc('month', o.T)
),
long AS ({unpivot_measures("runs_fc", ["RUN_DAY", "DAY_DATE", "VERTICAL"], "V")}),
signed AS (
    SELECT p.*, l.VERTICAL, l.MEASURE, l.DAY_DATE, V, CASE WHEN l.RUN_DAY = p.RUN_DAY THEN 1 ELSE -1 END AS S
    FROM pairs p JOIN long l ON l.RUN_DAY IN (p.RUN_DAY, p.RUN_DAY - 1) WHERE VERTICAL IS NOT NULL
)
SELECT RUN_DAY, VERTICAL, MEASURE, coalesce(sum(V) FILTER (WHERE S = -1), 0.0) AS OLD_TOTAL, coalesce(sum(V) FILTER (WHERE S = 1), 0.0) AS NEW_TOTAL,
       {_part("DAY_DATE <= T_OLD")} AS LATE_ROWS, {_part("DAY_DATE > T_OLD AND DAY_DATE <= T_NEW")} AS FORECAST_MISS, {_part("DAY_DATE > T_NEW")} AS NEW_SOURCE
FROM signed GROUP BY RUN_DAY, VERTICAL, MEASURE"""

_PANEL = f"""SELECT CREATED_DAY, VERTICAL, MEDIA_CHANNEL, {", ".join(f"{m} / S AS {m}" for m in PANEL_MEASURES)} FROM (
    SELECT CREATED_DAY, {CLEAN_VERTICAL} AS VERTICAL, {CLEAN_CHANNEL} AS MEDIA_CHANNEL, {_TOTALS} FROM fact_rows GROUP BY ALL
) JOIN usual ON usual.DAY = CREATED_DAY"""

LATE_LOAD_ADJUSTED_FORECAST_SQL = f"""WITH old AS ({fact_rows(None, source=AS_LOADED, where=f"CREATED_DAY <= {SETTLED} - 61")}),
usual AS (
    SELECT {SETTLED} - a AS DAY,
           coalesce(nullif((SELECT count(*) FILTER (WHERE {loaded_by("CREATED_DAY + a")}) / count(*) FROM old), 0), 1.0) AS S
    FROM (SELECT CAST(range AS INTEGER) AS a FROM range(1, 33))
),
fc AS ({forecast_sql(source=AS_LOADED, as_of=SETTLED, panel=_PANEL)})
SELECT fc.DAY_DATE, MAPPED_FROM, RECORD_TYPE, VERTICAL, MEDIA_CHANNEL, S AS LOADED_SHARE, {", ".join(PANEL_MEASURES)}
FROM fc LEFT JOIN usual ON DAY = CASE WHEN RECORD_TYPE = 'Actual' THEN fc.DAY_DATE ELSE MAPPED_FROM END"""

PROJECTION_DRIVER_LINES_SQL = f"""WITH fact_rows AS ({fact_rows(SETTLED)}),
{CALENDAR_CTE},
a AS (SELECT max(CREATED_DAY) AS T FROM fact_rows),
spine AS (
    SELECT CAST(T + i AS DATE) AS F, CAST(T - (6 - (i - 1) % 7) AS DATE) AS SRC
    FROM a, (SELECT CAST(range AS INTEGER) AS i FROM range(1, 32)) WHERE T + i <= last_day(T)
),
repeats AS (
    SELECT SRC, sum(coalesce(f.SOFTENER, 1.0) / coalesce(s.SOFTENER, 1.0)) AS W
    FROM spine LEFT JOIN cal f ON f.DAY_DATE = F LEFT JOIN cal s ON s.DAY_DATE = SRC GROUP BY SRC
),
lines AS (
    SELECT fact_id AS FACT_ID, loaded_at AS LOADED_AT, CREATED_DAY AS CREATED_DAY, campaign_id AS CAMPAIGN_ID, {REVENUE} AS REVENUE,
           CASE WHEN CREATED_DAY >= date_trunc('month', T) THEN 1.0 ELSE 0.0 END + coalesce(W, 0.0) AS WEIGHT
    FROM fact_rows JOIN a ON true LEFT JOIN repeats ON SRC = CREATED_DAY
)
SELECT *, REVENUE * WEIGHT AS INFLUENCE, REVENUE * WEIGHT / nullif((SELECT sum(REVENUE * WEIGHT) FROM lines), 0) AS SHARE
FROM lines ORDER BY abs(REVENUE * WEIGHT) DESC, FACT_ID, LOADED_AT LIMIT 100"""
