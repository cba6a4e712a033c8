"""Reference SQL (DuckDB) for the jobs in ``plans.run``, at their default arguments."""

from __future__ import annotations

from monthcast.functions.measures import PANEL_MEASURES
from monthcast.plans.checks_sql import (
    CALENDAR_RUNWAY_SQL,
    COMPLETENESS_GATE_SQL,
    HISTORY_SUFFICIENCY_SQL,
    PANEL_VALIDATION_FINDINGS_SQL,
    STALE_ANCHOR_WARNING_SQL,
)
from monthcast.plans.sql_parts import RUN_DAY, forecast_sql

_RUN_TS = f"timezone('UTC', CAST({RUN_DAY} AS TIMESTAMP) + INTERVAL 6 HOUR)"
_SNAPSHOT_OUT = (
    "forecast_upload_trunc_date AS FORECAST_UPLOAD_TRUNC_DATE, updated_datetime AS UPDATED_DATETIME, "
    "day_date AS DAY_DATE, mapped_from AS MAPPED_FROM, record_type AS RECORD_TYPE, vertical AS VERTICAL, "
    "media_channel AS MEDIA_CHANNEL, " + ", ".join(f"{m.lower()} AS {m}" for m in PANEL_MEASURES)
)

REPLACE_DAILY_SNAPSHOT_SQL = f"""WITH new_rows AS ({forecast_sql()})
SELECT {_SNAPSHOT_OUT} FROM forecast_snapshots WHERE forecast_upload_trunc_date <> {RUN_DAY}
UNION ALL
SELECT {RUN_DAY} AS FORECAST_UPLOAD_TRUNC_DATE, {_RUN_TS} AS UPDATED_DATETIME, * FROM new_rows"""

_FINDINGS = " UNION ALL ".join(
    f"SELECT * FROM ({sql})"
    for sql in [PANEL_VALIDATION_FINDINGS_SQL, HISTORY_SUFFICIENCY_SQL, COMPLETENESS_GATE_SQL,
                STALE_ANCHOR_WARNING_SQL, CALENDAR_RUNWAY_SQL]
)

GATED_DAILY_RUN_SQL = f"""WITH findings AS ({_FINDINGS}),
new_rows AS ({forecast_sql()})
SELECT {RUN_DAY} AS FORECAST_UPLOAD_TRUNC_DATE, {_RUN_TS} AS UPDATED_DATETIME, * FROM new_rows
WHERE NOT EXISTS (SELECT 1 FROM findings WHERE status IN ('FAIL', 'NO_BASELINE'))"""

# Replay: one forecast per run day of the three weeks up to the newest load day, each on the
# rows loaded before 06:00 UTC of its run day.
REPLAY_DAYS = 21


def _replay(k: int) -> str:
    run = f"({RUN_DAY} - {k})"
    source = f"(SELECT * FROM exec_report WHERE loaded_at < timezone('UTC', CAST({run} AS TIMESTAMP) + INTERVAL 6 HOUR))"
    return f"SELECT {run} AS RUN_DAY, * FROM ({forecast_sql(as_of=run, source=source)})"


MONTH_END_FORECAST_EVERY_DAY_SQL = "\nUNION ALL\n".join(_replay(k) for k in range(REPLAY_DAYS))
