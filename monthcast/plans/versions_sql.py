"""Reference SQL (DuckDB) for the jobs in ``plans.versions``."""

from __future__ import annotations

from monthcast.plans.sql_parts import REVENUE, fact_rows, money_total, utc_day, valid_day

FACT_VERSION_DEDUP_SQL = (
    "SELECT * FROM exec_report QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at DESC) = 1"
)

QUARANTINE_BAD_FACT_ROWS_SQL = f"""SELECT fact_id, loaded_at, created_day,
       CASE WHEN created_day IS NULL THEN 'null_day' ELSE 'bad_day' END AS REASON
FROM exec_report WHERE {valid_day()} IS NULL"""

FACT_RESTATEMENT_REPORT_SQL = f"""WITH v AS (SELECT DISTINCT fact_id, loaded_at, {REVENUE} AS R FROM exec_report),
s AS (
    SELECT fact_id, count(*) AS VERSIONS, min(loaded_at) AS FIRST_LOADED, max(loaded_at) AS LAST_LOADED,
           arg_min(R, loaded_at) AS FIRST_REVENUE, arg_max(R, loaded_at) AS LAST_REVENUE
    FROM v GROUP BY fact_id
)
SELECT * FROM s WHERE VERSIONS >= 2"""

# Distinct rows compare every column here (the job relies on the fact_id and loaded_at promise).
RELOAD_DUPLICATE_REPORT_SQL = f"""WITH r AS (SELECT {utc_day("loaded_at")} AS LOAD_DAY, * FROM exec_report),
n AS (SELECT LOAD_DAY, count(*) AS ROWS FROM r GROUP BY LOAD_DAY),
d AS (SELECT LOAD_DAY, count(*) AS DISTINCT_ROWS FROM (SELECT DISTINCT * FROM r) GROUP BY LOAD_DAY)
SELECT n.LOAD_DAY, n.ROWS, d.DISTINCT_ROWS, n.ROWS - d.DISTINCT_ROWS AS COPIES,
       (n.ROWS - d.DISTINCT_ROWS) / n.ROWS AS COPY_SHARE
FROM n JOIN d ON d.LOAD_DAY = n.LOAD_DAY"""

_CURRENT = "(SELECT * FROM exec_report QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at DESC) = 1)"
DEDUP_IMPACT_BY_DAY_SQL = f"""WITH raw AS ({fact_rows(None)}),
cur AS ({fact_rows(None, source=_CURRENT)}),
r AS (SELECT CREATED_DAY AS DAY, count(*) AS RAW_ROWS, {money_total(REVENUE)} AS RAW_REVENUE FROM raw GROUP BY 1),
c AS (SELECT CREATED_DAY AS DAY, count(*) AS CURRENT_ROWS, {money_total(REVENUE)} AS CURRENT_REVENUE FROM cur GROUP BY 1)
SELECT r.DAY, r.RAW_ROWS, r.RAW_REVENUE, coalesce(c.CURRENT_ROWS, 0) AS CURRENT_ROWS,
       coalesce(c.CURRENT_REVENUE, 0.0) AS CURRENT_REVENUE, r.RAW_REVENUE - coalesce(c.CURRENT_REVENUE, 0.0) AS EXCESS_REVENUE
FROM r LEFT JOIN c ON c.DAY = r.DAY"""
