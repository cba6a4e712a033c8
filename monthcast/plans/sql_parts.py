"""Building blocks of the reference SQL (DuckDB dialect) that states what each job returns.

The statements read the warehouse tables as views named after the tables. They are written
independently of the Spark plans (other formulas for source days, anti joins by ``NOT EXISTS``)
and are used by the tests to check the Spark jobs on real tables.
"""

from __future__ import annotations

from monthcast.functions.labels import VERTICAL_SPELLINGS
from monthcast.functions.measures import COMPOSITE_MEASURES, PANEL_MEASURES

# The run day by default: UTC day of the newest fact load.
RUN_DAY = "(SELECT CAST(timezone('UTC', max(loaded_at)) AS DATE) FROM exec_report)"


def valid_day(col: str = "created_day") -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"
    )


def utc_day(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def missing_label(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR {col} = '' THEN 'NULL' ELSE {col} END"


def clean_vertical(col: str = "vertical") -> str:
    cases = " ".join(f"WHEN {col} = '{raw}' THEN '{clean}'" for raw, clean in VERTICAL_SPELLINGS.items())
    return f"CASE WHEN {col} IS NULL OR {col} = '' THEN 'NULL' {cases} ELSE {col} END"


CLEAN_CHANNEL = missing_label("media_channel")
CLEAN_VERTICAL = clean_vertical()
IN_SEGMENT = "contains(vertical, 'Insurance')"


def composite(measure: str) -> str:
    return " + ".join(f"coalesce({c}, 0.0)" for c in COMPOSITE_MEASURES[measure])


REVENUE = f"({composite('CLICK_REVENUE')}) + ({composite('CALL_REVENUE')}) + ({composite('LEAD_REVENUE')})"


def money(expr: str) -> str:
    """Exact sum as decimal, rendered back to the nearest double."""
    return f"CAST(CAST(SUM(CAST({expr} AS DECIMAL(30,8))) AS VARCHAR) AS DOUBLE)"


def value(expr: str) -> str:
    """Exact sum of derived values with eighteen decimal places, as double."""
    return f"CAST(CAST(SUM(CAST({expr} AS DECIMAL(38, 18))) AS VARCHAR) AS DOUBLE)"


def value_total(expr: str) -> str:
    return f"coalesce({value(expr)}, 0.0)"


def money_total(expr: str) -> str:
    return f"coalesce({money(expr)}, 0.0)"


DIMENSION_SQL = {"VERTICAL": CLEAN_VERTICAL, "MEDIA_CHANNEL": CLEAN_CHANNEL, "CAMPAIGN_ID": "campaign_id"}
DIMENSION_TYPES = {"VERTICAL": "VARCHAR", "MEDIA_CHANNEL": "VARCHAR", "CAMPAIGN_ID": "BIGINT", "CHANNEL": "VARCHAR"}

# Usable calendar: parsed date, factor null (as 1) or above 0, dates with one factor only.
CALENDAR_CTE = """cal_rows AS (
    SELECT CAST(try_strptime(trim(day_date), '%m/%d/%Y') AS DATE) AS DAY_DATE, day_comments,
           coalesce(holiday_pct_modifier, 1.0) AS f, holiday_pct_modifier AS raw_f
    FROM holiday_calendar
), cal AS (
    SELECT DAY_DATE, min(day_comments) AS DAY_COMMENTS, min(f) AS SOFTENER, 1.0 / min(f) AS MAGNIFIER
    FROM cal_rows
    WHERE DAY_DATE IS NOT NULL AND (raw_f IS NULL OR raw_f > 0)
    GROUP BY DAY_DATE
    HAVING count(DISTINCT f) = 1
)"""

EMPTY_CALENDAR_CTE = """cal AS (
    SELECT CAST(NULL AS DATE) AS DAY_DATE, CAST(NULL AS VARCHAR) AS DAY_COMMENTS,
           CAST(NULL AS DOUBLE) AS SOFTENER, CAST(NULL AS DOUBLE) AS MAGNIFIER WHERE false
)"""


def fact_rows(as_of: str | None, window: int = 32, segment: bool = True, source: str = "exec_report",
              where: str = "") -> str:
    """Fact rows with a valid day ``CREATED_DAY``, inside the window before ``as_of`` when given."""
    conds = ["CREATED_DAY IS NOT NULL"]
    if as_of is not None:
        conds.append(f"CREATED_DAY BETWEEN ({as_of}) - {window} AND ({as_of}) - 1")
    if segment:
        conds.append(IN_SEGMENT)
    if where:
        conds.append(where)
    return f"SELECT * FROM (SELECT * REPLACE ({valid_day()} AS created_day) FROM {source}) f WHERE {' AND '.join(conds)}"


def panel_select(dims: list[str], measures: list[str], rows: str = "fact_rows") -> str:
    cols = ["CREATED_DAY AS CREATED_DAY"] + [f"{DIMENSION_SQL[d]} AS {d}" for d in dims]
    aggs = [f"{money_total(composite(m))} AS {m}" for m in measures]
    return f"SELECT {', '.join(cols + aggs)} FROM {rows} GROUP BY ALL"


def forecast_sql(
    dims: list[str] = ("VERTICAL", "MEDIA_CHANNEL"),
    measures: list[str] = PANEL_MEASURES,
    window: int = 32,
    segment: bool = True,
    plain: bool = False,
    soften_anchor_day: bool = False,
    source: str = "exec_report",
    as_of: str = RUN_DAY,
    text_dates: bool = False,
    panel: str | None = None,
) -> str:
    """The month-end forecast for one run day, per the rules of the daily job; ``panel`` replaces the
    extract by any query over ``fact_rows`` with ``CREATED_DAY``, the dimensions and the measures."""
    dims, measures = list(dims), list(measures)
    cal = EMPTY_CALENDAR_CTE if plain else CALENDAR_CTE
    dim_p = "".join(f", p.{d}" for d in dims)
    dim_null = "".join(f", CAST(NULL AS {DIMENSION_TYPES[d]}) AS {d}" for d in dims)
    scale = "(coalesce(ht.SOFTENER, 1.0) / coalesce(hs.SOFTENER, 1.0))"
    fc_m = ", ".join(f"p.{m} * {scale} AS {m}" for m in measures)
    zero_m = ", ".join(f"0.0 AS {m}" for m in measures)
    anchor_factor = "CASE WHEN p.CREATED_DAY = a.T THEN coalesce(hd.SOFTENER, 1.0) ELSE 1.0 END"
    act_m = ", ".join((f"p.{m} * {anchor_factor} AS {m}" if soften_anchor_day else f"p.{m}") for m in measures)
    day_out = "strftime(DAY_DATE, '%Y-%m-%d') AS DAY_DATE" if text_dates else "DAY_DATE"
    src_out = "coalesce(strftime(MAPPED_FROM, '%Y-%m-%d'), '') AS MAPPED_FROM" if text_dates else "MAPPED_FROM"
    out_cols = ", ".join([day_out, src_out, "RECORD_TYPE", *dims, *measures])
    return f"""WITH fact_rows AS ({fact_rows(as_of, window, segment, source)}),
panel AS ({panel or panel_select(dims, measures)}),
a AS (SELECT max(CREATED_DAY) AS T FROM panel),
{cal},
spine AS (
    SELECT CAST(a.T + CAST(r.i AS INTEGER) AS DATE) AS DAY_DATE, a.T
    FROM a, range(1, 32) r(i)
    WHERE a.T IS NOT NULL AND a.T + CAST(r.i AS INTEGER) <= last_day(a.T)
),
spine_src AS (
    SELECT DAY_DATE, CAST(T - CAST((isodow(T) - isodow(DAY_DATE) + 7) % 7 AS INTEGER) AS DATE) AS SRC FROM spine
),
act AS (
    SELECT p.CREATED_DAY AS DAY_DATE, CAST(NULL AS DATE) AS MAPPED_FROM, 'Actual' AS RECORD_TYPE{dim_p}, {act_m}
    FROM panel p JOIN a ON year(p.CREATED_DAY) = year(a.T) AND month(p.CREATED_DAY) = month(a.T)
    LEFT JOIN cal hd ON hd.DAY_DATE = p.CREATED_DAY
),
fc AS (
    SELECT s.DAY_DATE, s.SRC AS MAPPED_FROM, 'Forecast' AS RECORD_TYPE{dim_p}, {fc_m}
    FROM spine_src s JOIN panel p ON p.CREATED_DAY = s.SRC
    LEFT JOIN cal ht ON ht.DAY_DATE = s.DAY_DATE
    LEFT JOIN cal hs ON hs.DAY_DATE = s.SRC
),
orphan AS (
    SELECT s.DAY_DATE, CAST(NULL AS DATE) AS MAPPED_FROM, 'Forecast' AS RECORD_TYPE{dim_null}, {zero_m}
    FROM spine_src s WHERE NOT EXISTS (SELECT 1 FROM panel p WHERE p.CREATED_DAY = s.SRC)
),
forecast AS (SELECT * FROM act UNION ALL SELECT * FROM fc UNION ALL SELECT * FROM orphan)
SELECT {out_cols} FROM forecast"""


def with_forecast(body: str, **kwargs) -> str:
    """Wraps a query over the CTE ``forecast_rows`` holding the daily forecast."""
    return f"WITH forecast_rows AS ({forecast_sql(**kwargs)})\n{body}"


def unpivot_measures(table: str, keys: list[str], value: str = "VALUE", measures: list[str] = PANEL_MEASURES) -> str:
    """One row per key and measure (nulls kept)."""
    parts = [f"SELECT {', '.join(keys)}, '{m}' AS MEASURE, {m} AS {value} FROM {table}" for m in measures]
    return " UNION ALL ".join(parts)
