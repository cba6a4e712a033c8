"""Reference SQL (DuckDB) for the jobs in ``plans.snapshots``, at their default arguments."""

from __future__ import annotations

from monthcast.functions.measures import PANEL_MEASURES
from monthcast.plans.sql_parts import RUN_DAY, forecast_sql, value, value_total

_M = PANEL_MEASURES
SNAP_CTE = (
    "snap AS (SELECT forecast_upload_trunc_date AS U, updated_datetime AS S, day_date AS DAY_DATE, "
    "mapped_from AS MAPPED_FROM, record_type AS RECORD_TYPE, vertical AS VERTICAL, media_channel AS MEDIA_CHANNEL, "
    + ", ".join(f"{m.lower()} AS {m}" for m in _M)
    + " FROM forecast_snapshots),\nlatest AS (SELECT s.* FROM snap s WHERE s.S = (SELECT max(x.S) FROM snap x WHERE x.U = s.U))"
)
_NEWEST = "U = (SELECT max(U) FROM snap) AND S = (SELECT max(S) FROM snap WHERE U = (SELECT max(U) FROM snap))"
_OUT = "U AS FORECAST_UPLOAD_TRUNC_DATE, S AS UPDATED_DATETIME, DAY_DATE, MAPPED_FROM, RECORD_TYPE, VERTICAL, MEDIA_CHANNEL, " + ", ".join(_M)
_KEY = ["DAY_DATE", "VERTICAL", "MEDIA_CHANNEL"]


def _same_key(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in _KEY)


LATEST_PUBLISHED_FORECAST_SQL = f"WITH {SNAP_CTE}\nSELECT {_OUT} FROM snap WHERE {_NEWEST}"

PENDING_UPLOAD_DAYS_SQL = f"""WITH b AS (SELECT {RUN_DAY} AS l),
d AS (SELECT CAST(g AS DATE) AS RUN_DAY FROM b,
      generate_series(CAST(date_trunc('month', b.l) AS TIMESTAMP), CAST(b.l AS TIMESTAMP), INTERVAL 1 DAY) t(g))
SELECT RUN_DAY FROM d WHERE RUN_DAY NOT IN (SELECT forecast_upload_trunc_date FROM forecast_snapshots)"""

_SCORED = " UNION ALL ".join(
    f"SELECT CAST(f.DAY_DATE - f.U AS INTEGER) AS HORIZON, '{m}' AS MEASURE, f.{m} AS F, t.T_{m} AS T "
    f"FROM fc f JOIN truth t ON f.DAY_DATE = t.DAY_DATE AND f.VERTICAL = t.VERTICAL AND f.MEDIA_CHANNEL = t.MEDIA_CHANNEL"
    for m in _M
)
FORECAST_ERROR_BY_HORIZON_SQL = f"""WITH {SNAP_CTE},
act AS (SELECT * FROM latest WHERE RECORD_TYPE = 'Actual'),
lu AS (SELECT DAY_DATE, VERTICAL, MEDIA_CHANNEL, max(U) AS U FROM act GROUP BY DAY_DATE, VERTICAL, MEDIA_CHANNEL),
truth AS (
    SELECT a.DAY_DATE, a.VERTICAL, a.MEDIA_CHANNEL, {", ".join(f"{value(f"a.{m}")} / count(*) AS T_{m}" for m in _M)}
    FROM act a JOIN lu ON a.DAY_DATE = lu.DAY_DATE AND a.VERTICAL = lu.VERTICAL AND a.MEDIA_CHANNEL = lu.MEDIA_CHANNEL
                      AND a.U = lu.U
    GROUP BY a.DAY_DATE, a.VERTICAL, a.MEDIA_CHANNEL
),
fc AS (SELECT * FROM latest WHERE RECORD_TYPE = 'Forecast'),
scored AS ({_SCORED}),
g AS (SELECT HORIZON, MEASURE, count(*) AS N, {value_total("F")} AS FORECAST_SUM, {value_total("T")} AS ACTUAL_SUM,
             {value_total("abs(F - T)")} AS ABS_ERROR_SUM, {value_total("abs(T)")} AS ABS_TRUTH
      FROM scored GROUP BY HORIZON, MEASURE)
SELECT HORIZON, MEASURE, N, FORECAST_SUM, ACTUAL_SUM, ABS_ERROR_SUM,
       CASE WHEN ABS_TRUTH <> 0 THEN ABS_ERROR_SUM / ABS_TRUTH END AS WAPE
FROM g"""

_DRIFT_LONG = " UNION ALL ".join(
    f"SELECT FORECAST_UPLOAD_TRUNC_DATE, MONTH, VERTICAL, '{m}' AS MEASURE, {m} AS PROJECTED_TOTAL FROM t" for m in _M
)
SNAPSHOT_FORECAST_DRIFT_SQL = f"""WITH {SNAP_CTE},
t AS (SELECT U AS FORECAST_UPLOAD_TRUNC_DATE, strftime(DAY_DATE, '%Y-%m') AS MONTH, VERTICAL,
             {", ".join(f"{value_total(m)} AS {m}" for m in _M)}
      FROM latest WHERE VERTICAL IS NOT NULL GROUP BY ALL),
long AS ({_DRIFT_LONG})
SELECT FORECAST_UPLOAD_TRUNC_DATE, MONTH, VERTICAL, MEASURE, PROJECTED_TOTAL,
       PROJECTED_TOTAL - lag(PROJECTED_TOTAL) OVER (PARTITION BY MONTH, VERTICAL, MEASURE ORDER BY FORECAST_UPLOAD_TRUNC_DATE) AS CHANGE
FROM long"""

_RULE = (
    "(RECORD_TYPE = 'Actual' AND MAPPED_FROM IS NULL) OR (RECORD_TYPE = 'Forecast' AND ("
    "(MAPPED_FROM IS NULL AND VERTICAL IS NULL AND MEDIA_CHANNEL IS NULL) OR "
    "(DAY_DATE - MAPPED_FROM BETWEEN 1 AND 36 AND isodow(DAY_DATE) = isodow(MAPPED_FROM))))"
)
SNAPSHOT_INTEGRITY_CHECK_SQL = f"""WITH {SNAP_CTE},
d AS (SELECT U FROM snap GROUP BY U, S, DAY_DATE, VERTICAL, MEDIA_CHANNEL HAVING count(*) > 1),
dd AS (SELECT U, count(*) AS DUPLICATE_KEYS FROM d GROUP BY U),
s AS (SELECT U, count(*) AS ROWS, count(DISTINCT S) AS STAMPS,
             count(*) FILTER (WHERE NOT coalesce({_RULE}, false)) AS BAD_ROWS,
             count(DISTINCT strftime(DAY_DATE, '%Y-%m')) AS MONTHS
      FROM snap GROUP BY U)
SELECT s.U AS FORECAST_UPLOAD_TRUNC_DATE, s.ROWS, s.STAMPS, coalesce(dd.DUPLICATE_KEYS, 0) AS DUPLICATE_KEYS, s.BAD_ROWS, s.MONTHS
FROM s LEFT JOIN dd ON dd.U = s.U"""

_RESTATED_LONG = " UNION ALL ".join(
    f"SELECT DAY_DATE, VERTICAL, MEDIA_CHANNEL, '{m}' AS MEASURE, FU AS FIRST_UPLOAD, LU AS LAST_UPLOAD, "
    f"F_{m} AS FIRST_VALUE, L_{m} AS LAST_VALUE, CASE WHEN F_{m} <> 0 THEN (L_{m} - F_{m}) / F_{m} END AS CHANGE_RATIO FROM j"
    for m in _M
)
ACTUAL_RESTATEMENT_REPORT_SQL = f"""WITH {SNAP_CTE},
pu AS (SELECT DAY_DATE, VERTICAL, MEDIA_CHANNEL, U, {", ".join(f"{value(m)} / count(*) AS {m}" for m in _M)}
       FROM latest WHERE RECORD_TYPE = 'Actual' GROUP BY DAY_DATE, VERTICAL, MEDIA_CHANNEL, U),
k AS (SELECT DAY_DATE, VERTICAL, MEDIA_CHANNEL, min(U) AS FU, max(U) AS LU FROM pu
      GROUP BY DAY_DATE, VERTICAL, MEDIA_CHANNEL HAVING count(*) >= 2),
j AS (SELECT k.*, {", ".join(f"f.{m} AS F_{m}, l.{m} AS L_{m}" for m in _M)}
      FROM k JOIN pu f ON {_same_key("f", "k")} AND f.U = k.FU JOIN pu l ON {_same_key("l", "k")} AND l.U = k.LU)
{_RESTATED_LONG}"""


def _preview_long() -> str:
    parts = []
    for m in _M:
        o, n = f"CASE WHEN HO THEN O_{m} END", f"CASE WHEN HN THEN N_{m} END"
        change = (
            f"CASE WHEN HN AND NOT HO THEN 'added' WHEN HO AND NOT HN THEN 'removed' "
            f"WHEN abs(N_{m} - O_{m}) > 1e-9 * greatest(abs(N_{m}), abs(O_{m})) THEN 'changed' END"
        )
        parts.append(f"SELECT DAY_DATE, VERTICAL, MEDIA_CHANNEL, '{m}' AS MEASURE, {change} AS CHANGE, "
                     f"{o} AS OLD_VALUE, {n} AS NEW_VALUE FROM j")
    return " UNION ALL ".join(parts)


SNAPSHOT_CHANGE_PREVIEW_SQL = f"""WITH new_rows AS ({forecast_sql()}),
{SNAP_CTE},
old_rows AS (SELECT * FROM snap WHERE {_NEWEST}),
n AS (SELECT DAY_DATE, VERTICAL, MEDIA_CHANNEL, {", ".join(f"{value_total(m)} AS {m}" for m in _M)}, true AS p
      FROM new_rows GROUP BY DAY_DATE, VERTICAL, MEDIA_CHANNEL),
o AS (SELECT DAY_DATE, VERTICAL, MEDIA_CHANNEL, {", ".join(f"{value_total(m)} AS {m}" for m in _M)}, true AS p
      FROM old_rows GROUP BY DAY_DATE, VERTICAL, MEDIA_CHANNEL),
j AS (SELECT {", ".join(f"CASE WHEN n.p THEN n.{k} ELSE o.{k} END AS {k}" for k in _KEY)},
             n.p IS NOT NULL AS HN, o.p IS NOT NULL AS HO,
             {", ".join(f"n.{m} AS N_{m}, o.{m} AS O_{m}" for m in _M)}
      FROM n FULL OUTER JOIN o ON {_same_key("n", "o")}),
long AS ({_preview_long()})
SELECT * FROM long WHERE CHANGE IS NOT NULL"""
