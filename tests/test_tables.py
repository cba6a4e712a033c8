"""Committed tables: what readers see when a change stops between any two of its steps."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from monthcast.operators.snapshots import create_snapshot_table, read_snapshot_table, replace_snapshot
from monthcast.operators.tables import CommittedTable

# Made-up rows: a key, the day they belong to, and which write they come from.
SCHEMA = "ID long, DAY date, WRITE string"
DAYS = [dt.date(2026, 1, d) for d in (1, 2, 3)]


def rows(spark, write: str, days=DAYS):
    return spark.createDataFrame([(i, day, write) for i, day in enumerate(days)], SCHEMA)


def content(table: CommittedTable) -> dict:
    return {r["DAY"]: r["WRITE"] for r in table.read().collect()}


class Stop(Exception):
    """Raised in place of a step."""


@pytest.mark.parametrize("step", ["_names", "_commit"])
def test_a_stop_before_the_commit_leaves_the_old_rows(spark, tmp_path, monkeypatch, step):
    path = str(tmp_path / "t")
    CommittedTable(spark, path, "DAY").replace(rows(spark, "old"))
    written, own = [], CommittedTable(spark, path, "DAY")
    original = getattr(CommittedTable, step)

    def stop(self, *args):
        if step == "_commit" or args[0].startswith("VERSION="):
            written.extend(n for n in os.listdir(path) if n.startswith("VERSION="))
            raise Stop
        return original(self, *args)

    with monkeypatch.context() as m, pytest.raises(Stop):
        m.setattr(CommittedTable, step, stop)
        own.replace(rows(spark, "new", DAYS[1:]))
    assert len(written) == 2 and content(own) == dict.fromkeys(DAYS, "old")
    own.replace(rows(spark, "new", DAYS[1:]))
    assert content(own) == {DAYS[0]: "old", DAYS[1]: "new", DAYS[2]: "new"}


def test_a_half_written_commit_is_not_read(spark, tmp_path):
    table = CommittedTable(spark, str(tmp_path / "t"), "DAY")
    table.replace(rows(spark, "old"))
    (tmp_path / "t" / "_commits" / "new-stopped").write_text('{"schema"')
    assert content(CommittedTable(spark, str(tmp_path / "t"), "DAY")) == dict.fromkeys(DAYS, "old")


def test_a_second_writer_is_told(spark, tmp_path, monkeypatch):
    table = CommittedTable(spark, str(tmp_path / "t"), "DAY")
    table.replace(rows(spark, "first"))
    monkeypatch.setattr(CommittedTable, "_commit_numbers", lambda self: [])
    with pytest.raises(RuntimeError, match="another writer"):
        CommittedTable(spark, str(tmp_path / "t"), "DAY").replace(rows(spark, "second"))


def test_readers_of_the_last_commit_finish_and_older_versions_go(spark, tmp_path):
    table = CommittedTable(spark, str(tmp_path / "t"), "DAY")
    for write in ("a", "b", "c", "d"):
        before = table.read() if table.exists() else None
        table.replace(rows(spark, write))
        if before is not None:
            assert before.count() == 3
    assert len([n for n in os.listdir(table.path) if n.startswith("VERSION=")]) == 2


def test_upserts_touch_only_their_partitions_and_repeat_safely(spark, tmp_path):
    table = CommittedTable(spark, str(tmp_path / "t"), "DAY")
    table.replace(rows(spark, "old"))
    update = spark.createDataFrame([(1, DAYS[1], "new"), (9, DAYS[1], "new")], SCHEMA)
    kept = table.state()["parts"][f"DAY={DAYS[0]}"]
    for _ in range(2):
        assert table.upsert(update, ["ID"]) == [DAYS[1]]
        assert sorted(map(tuple, table.read().collect())) == [(0, DAYS[0], "old"), (1, DAYS[1], "new"), (2, DAYS[2], "old"), (9, DAYS[1], "new")]
    assert table.state()["parts"][f"DAY={DAYS[0]}"] == kept
    assert table.upsert(update.limit(0), ["ID"]) == []


def test_a_stopped_upload_keeps_the_published_day(spark, tmp_path, monkeypatch):
    path, day = str(tmp_path / "s"), DAYS[0]
    upload = rows(spark, "old").withColumnRenamed("DAY", "FORECAST_UPLOAD_TRUNC_DATE")
    create_snapshot_table(upload, path)
    with monkeypatch.context() as m, pytest.raises(Stop):
        m.setattr(CommittedTable, "_commit", lambda *a: (_ for _ in ()).throw(Stop()))
        replace_snapshot(upload.limit(0), path, day)
    assert read_snapshot_table(spark, path, upload.schema).count() == 3
    replace_snapshot(upload.limit(0), path, day)
    assert read_snapshot_table(spark, path, upload.schema).count() == 2
