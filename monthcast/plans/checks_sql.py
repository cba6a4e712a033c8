"""Reference SQL (DuckDB) for the jobs in ``plans.checks``, at their default arguments."""

from __future__ import annotations

from monthcast.functions.measures import PANEL_MEASURES
from monthcast.plans.checks import PROVIDED_COLUMNS
from monthcast.plans.sql_parts import (
    CALENDAR_CTE,
    RUN_DAY,
    composite,
    fact_rows,
    money_total,
    panel_select,
    unpivot_measures,
)

_EXTRACT = f"""fact_rows AS ({fact_rows(RUN_DAY)}),
panel AS ({panel_select(["VERTICAL", "MEDIA_CHANNEL"], PANEL_MEASURES)}),
a AS (SELECT max(CREATED_DAY) AS T FROM panel),
{CALENDAR_CTE}"""

_MEASURE_VALUES = ", ".join(f"('{m}')" for m in PANEL_MEASURES)


def _grade(latest: str, delta: str, has_baseline: str) -> tuple[str, str]:
    base = f"({latest} + {delta})"
    ratio = f"abs({delta} / {base})"
    status = (
        f"CASE WHEN NOT ({has_baseline}) THEN 'NO_BASELINE' WHEN {delta} IS NULL THEN 'PASS' "
        f"WHEN {base} = 0 THEN 'FAIL' WHEN {ratio} >= 0.60 THEN 'FAIL' WHEN {ratio} >= 0.40 THEN 'WARN' ELSE 'PASS' END"
    )
    value = f"CASE WHEN ({has_baseline}) AND {delta} IS NOT NULL AND {base} <> 0 THEN {ratio} END"
    return status, value


PANEL_VALIDATION_FINDINGS_SQL = f"""WITH {_EXTRACT},
s AS (SELECT count(*) AS n, count(*) FILTER (WHERE VERTICAL IS NULL) AS dv,
             count(*) FILTER (WHERE MEDIA_CHANNEL IS NULL) AS dc FROM panel)
SELECT 'row_floor' AS "check", '*' AS subject, CASE WHEN n <= 1 THEN 'FAIL' ELSE 'PASS' END AS status,
       CAST(n AS DOUBLE) AS value FROM s
UNION ALL SELECT 'dimension', 'VERTICAL', CASE WHEN dv > 0 THEN 'WARN' ELSE 'PASS' END, CAST(dv AS DOUBLE) FROM s
UNION ALL SELECT 'dimension', 'MEDIA_CHANNEL', CASE WHEN dc > 0 THEN 'WARN' ELSE 'PASS' END, CAST(dc AS DOUBLE) FROM s
UNION ALL SELECT 'measure', MEASURE, 'PASS', 0.0 FROM (VALUES {_MEASURE_VALUES}) m(MEASURE)
UNION ALL SELECT 'date', 'CREATED_DAY', 'PASS', 0.0"""

HISTORY_SUFFICIENCY_SQL = f"""WITH {_EXTRACT},
s AS (SELECT count(DISTINCT CREATED_DAY) AS n, max(CREATED_DAY) AS T FROM panel)
SELECT 'history' AS "check", 'CREATED_DAY' AS subject,
       CASE WHEN T IS NOT NULL AND n >= (CASE WHEN T = last_day(T) THEN day(last_day(T))
                                              WHEN day(T) BETWEEN 2 AND 7 THEN 7 ELSE day(T) END)
            THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(n AS DOUBLE) AS value
FROM s"""


def _same_weekday_totals(normalized: bool, keys: list[str]) -> str:
    key_cols = "".join(f"p.{k}, " for k in keys)
    h = "coalesce(c.SOFTENER, 1.0)" if normalized else "1.0"
    cols = ", ".join(f"{money_total(f'p.{m}')} / {h} AS {m}" for m in PANEL_MEASURES)
    return f"""SELECT {key_cols}p.CREATED_DAY AS DAY, {cols}
    FROM panel p JOIN a ON isodow(p.CREATED_DAY) = isodow(a.T) AND p.CREATED_DAY <= a.T
    LEFT JOIN cal c ON c.DAY_DATE = p.CREATED_DAY
    GROUP BY {key_cols}p.CREATED_DAY, c.SOFTENER"""


def gate_sql(normalized: bool, check: str) -> str:
    status, value = _grade("l.L", "b.d", "coalesce(b.n, 0) > 0")
    return f"""WITH {_EXTRACT},
tot AS ({_same_weekday_totals(normalized, [])}),
long AS ({unpivot_measures("tot", ["DAY"], "TOTAL")}),
l AS (SELECT MEASURE, TOTAL AS L FROM long, a WHERE DAY = a.T),
b AS (SELECT long.MEASURE, count(*) AS n, min(CASE WHEN TOTAL - L > 0 THEN TOTAL - L END) AS d
      FROM long JOIN l ON l.MEASURE = long.MEASURE, a WHERE DAY < a.T GROUP BY long.MEASURE)
SELECT '{check}' AS "check", l.MEASURE AS subject, {status} AS status, {value} AS value
FROM l LEFT JOIN b ON b.MEASURE = l.MEASURE"""


COMPLETENESS_GATE_SQL = gate_sql(True, "completeness")
COMPLETENESS_GATE_UNNORMALIZED_SQL = gate_sql(False, "completeness_raw")

GATE_BASELINE_DETAIL_SQL = f"""WITH {_EXTRACT},
tot AS ({_same_weekday_totals(True, [])}),
long AS ({unpivot_measures("tot", ["DAY"], "TOTAL")}),
l AS (SELECT MEASURE, TOTAL AS L FROM long, a WHERE DAY = a.T),
rows AS (SELECT long.DAY AS BASELINE_DAY, long.MEASURE, l.L AS LATEST_TOTAL, long.TOTAL AS BASELINE_TOTAL,
                long.TOTAL - l.L AS DELTA
         FROM long JOIN l ON l.MEASURE = long.MEASURE, a WHERE long.DAY < a.T),
m AS (SELECT MEASURE, min(DELTA) FILTER (WHERE DELTA > 0) AS md FROM rows GROUP BY MEASURE)
SELECT BASELINE_DAY, rows.MEASURE, LATEST_TOTAL, BASELINE_TOTAL, DELTA, DELTA > 0 AS COUNTED,
       coalesce(DELTA > 0 AND DELTA = m.md, false) AS NEAREST
FROM rows JOIN m ON m.MEASURE = rows.MEASURE"""

_BY_VERTICAL_STATUS = _grade("g.L", "agg.d", "nb.c > 0")
COMPLETENESS_GATE_BY_VERTICAL_SQL = f"""WITH {_EXTRACT},
bdays AS (SELECT DISTINCT CREATED_DAY AS DAY FROM panel, a WHERE isodow(CREATED_DAY) = isodow(a.T) AND CREATED_DAY < a.T),
verts AS (SELECT DISTINCT VERTICAL FROM panel),
tot AS ({_same_weekday_totals(True, ["VERTICAL"])}),
long AS ({unpivot_measures("tot", ["VERTICAL", "DAY"], "TOTAL")}),
grid_l AS (
    SELECT v.VERTICAL, m.MEASURE, coalesce(x.TOTAL, 0.0) AS L
    FROM verts v CROSS JOIN (VALUES {_MEASURE_VALUES}) m(MEASURE)
    LEFT JOIN long x ON x.VERTICAL = v.VERTICAL AND x.MEASURE = m.MEASURE AND x.DAY = (SELECT T FROM a)
),
grid_b AS (
    SELECT g.VERTICAL, g.MEASURE, g.L, coalesce(x.TOTAL, 0.0) AS B
    FROM grid_l g CROSS JOIN bdays b
    LEFT JOIN long x ON x.VERTICAL = g.VERTICAL AND x.MEASURE = g.MEASURE AND x.DAY = b.DAY
),
agg AS (SELECT VERTICAL, MEASURE, min(CASE WHEN B - L > 0 THEN B - L END) AS d FROM grid_b GROUP BY VERTICAL, MEASURE),
nb AS (SELECT count(*) AS c FROM bdays)
SELECT g.VERTICAL, g.MEASURE, {_BY_VERTICAL_STATUS[0]} AS STATUS, {_BY_VERTICAL_STATUS[1]} AS SHORTFALL
FROM grid_l g LEFT JOIN agg ON agg.VERTICAL = g.VERTICAL AND agg.MEASURE = g.MEASURE, nb"""

_HISTORY_STATUS = _grade("L", "d", "n > 0")
COMPLETENESS_HISTORY_SQL = f"""WITH fact_rows AS ({fact_rows(None)}),
{CALENDAR_CTE},
daily AS (SELECT CREATED_DAY AS DAY, {", ".join(f"{money_total(composite(m))} AS {m}" for m in PANEL_MEASURES)}
          FROM fact_rows GROUP BY CREATED_DAY),
norm AS (SELECT d.DAY, {", ".join(f"d.{m} / coalesce(c.SOFTENER, 1.0) AS {m}" for m in PANEL_MEASURES)}
         FROM daily d LEFT JOIN cal c ON c.DAY_DATE = d.DAY),
long AS ({unpivot_measures("norm", ["DAY"], "TOTAL")}),
pairs AS (SELECT x.DAY, x.MEASURE, x.TOTAL AS L, y.TOTAL AS B FROM long x
          LEFT JOIN long y ON y.MEASURE = x.MEASURE AND y.DAY IN (x.DAY - 7, x.DAY - 14, x.DAY - 21, x.DAY - 28)),
agg AS (SELECT DAY, MEASURE, L, count(B) AS n, min(CASE WHEN B - L > 0 THEN B - L END) AS d FROM pairs GROUP BY DAY, MEASURE, L)
SELECT DAY, MEASURE, {_HISTORY_STATUS[0]} AS STATUS, {_HISTORY_STATUS[1]} AS SHORTFALL FROM agg"""

STALE_ANCHOR_WARNING_SQL = f"""WITH fact_rows AS ({fact_rows(RUN_DAY)}),
s AS (SELECT ({RUN_DAY} - 1) - max(CREATED_DAY) AS v FROM fact_rows)
SELECT 'stale_anchor' AS "check", 'CREATED_DAY' AS subject,
       CASE WHEN v IS NULL OR v > 0 THEN 'WARN' ELSE 'PASS' END AS status, CAST(v AS DOUBLE) AS value FROM s"""

CALENDAR_RUNWAY_SQL = f"""WITH {CALENDAR_CTE},
r AS (SELECT DAY_DATE FROM cal ORDER BY DAY_DATE DESC LIMIT 1 OFFSET 7),
n AS (SELECT count(*) AS c FROM cal)
SELECT 'calendar_runway' AS "check", 'DAY_DATE' AS subject,
       CASE WHEN n.c < 8 OR r.DAY_DATE <= {RUN_DAY} THEN 'WARN' ELSE 'PASS' END AS status,
       CASE WHEN n.c >= 8 THEN CAST(r.DAY_DATE - {RUN_DAY} AS DOUBLE) END AS value
FROM n LEFT JOIN r ON true"""

LOAD_HOLIDAY_CALENDAR_SQL = f"WITH {CALENDAR_CTE} SELECT DAY_DATE, DAY_COMMENTS, SOFTENER, MAGNIFIER FROM cal"


def _in_list(values: list[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


VALIDATE_RUN_SPECS_SQL = f"""WITH d AS (
    SELECT spec_name, 'date' AS ROLE, date_col AS "COLUMN" FROM run_specs
    UNION SELECT spec_name, 'dimension', unnest(dimensions) FROM run_specs
    UNION SELECT spec_name, 'measure', unnest(measures) FROM run_specs
)
SELECT spec_name, ROLE, "COLUMN",
       CASE WHEN (ROLE = 'date' AND "COLUMN" IN ({_in_list(PROVIDED_COLUMNS["date"])}))
              OR (ROLE = 'dimension' AND "COLUMN" IN ({_in_list(PROVIDED_COLUMNS["dimension"])}))
              OR (ROLE = 'measure' AND "COLUMN" IN ({_in_list(PROVIDED_COLUMNS["measure"])}))
            THEN 'PASS' ELSE 'FAIL' END AS STATUS
FROM d"""

SERIES_COVERAGE_GAPS_SQL = f"""WITH {_EXTRACT},
future AS (SELECT CAST(a.T + CAST(i AS INTEGER) AS DATE) AS d FROM a, range(1, 32) r(i)
           WHERE a.T + CAST(i AS INTEGER) <= last_day(a.T)),
fw AS (SELECT isodow(d) - 1 AS WEEKDAY, count(*) AS MISSING_DAYS FROM future GROUP BY 1),
series AS (SELECT DISTINCT VERTICAL, MEDIA_CHANNEL FROM panel, a
           WHERE (year(CREATED_DAY) = year(a.T) AND month(CREATED_DAY) = month(a.T)) OR CREATED_DAY >= a.T - 6)
SELECT s.VERTICAL, s.MEDIA_CHANNEL, CAST(fw.WEEKDAY AS INTEGER) AS WEEKDAY, CAST(fw.MISSING_DAYS AS INTEGER) AS MISSING_DAYS
FROM series s CROSS JOIN fw CROSS JOIN a
WHERE NOT EXISTS (SELECT 1 FROM panel p WHERE p.VERTICAL = s.VERTICAL AND p.MEDIA_CHANNEL = s.MEDIA_CHANNEL
                  AND p.CREATED_DAY >= a.T - 6 AND isodow(p.CREATED_DAY) - 1 = fw.WEEKDAY)"""

_CALENDAR_ROWS = """cal_raw AS (
    SELECT day_date AS RAW_DAY_DATE, CAST(try_strptime(trim(day_date), '%m/%d/%Y') AS DATE) AS DAY_DATE,
           day_comments AS DAY_COMMENTS, holiday_pct_modifier AS FACTOR FROM holiday_calendar
), bad AS (
    SELECT *, CASE WHEN DAY_DATE IS NULL THEN 'bad_date' WHEN FACTOR <= 0 THEN 'bad_factor' END AS REASON FROM cal_raw
), usable AS (SELECT * FROM bad WHERE REASON IS NULL),
conflicts AS (SELECT DAY_DATE FROM usable GROUP BY DAY_DATE HAVING count(DISTINCT coalesce(FACTOR, 1.0)) > 1),
quarantine AS (
    SELECT RAW_DAY_DATE, DAY_DATE, DAY_COMMENTS, FACTOR, REASON FROM bad WHERE REASON IS NOT NULL
    UNION ALL
    SELECT RAW_DAY_DATE, DAY_DATE, DAY_COMMENTS, FACTOR, 'conflicting_factor' FROM usable
    WHERE DAY_DATE IN (SELECT DAY_DATE FROM conflicts)
)"""

CALENDAR_QUARANTINE_SQL = f"WITH {_CALENDAR_ROWS} SELECT * FROM quarantine"

DAILY_RUN_FINDINGS_SQL = " UNION ALL ".join(
    [f"SELECT * FROM ({sql})" for sql in [PANEL_VALIDATION_FINDINGS_SQL, HISTORY_SUFFICIENCY_SQL, COMPLETENESS_GATE_SQL,
                                          STALE_ANCHOR_WARNING_SQL, CALENDAR_RUNWAY_SQL]]
    + [f"SELECT * FROM (WITH {_CALENDAR_ROWS} SELECT 'calendar_quarantine' AS \"check\", REASON AS subject, "
       "'WARN' AS status, CAST(count(*) AS DOUBLE) AS value FROM quarantine GROUP BY REASON)"]
)
