"""Merging exports gives one table whatever their order, and never a broken one."""

from __future__ import annotations

import types

import pytest

from cardpulse.plans import event_table
from cardpulse.sources import shared_work_dir
from tests.attempts import raw_events

ROWS = [
    (1, 10, "01 08:00", "failed", {"error_message": 'said "no",\nthen hung up', "payment_processor": " PSP-C "}),
    (2, 10, "02 08:00", "complete", {"bin": "411111.0"}),
    (3, 11, "02 23:59", "failed", {"payment_method": "spei"}),
    (4, None, None, "pending", {"installment_amount": None}),
    (5, 12, "40 08:00", "failed"),
    (6, 12, "01 00:00", "failed"),
]
# Overlapping exports; the last one brings a late attempt of the first day.
EXPORTS = [[0, 1, 1], [1, 2, 3, 4], [5, 0]]


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("exports"))
    for k, places in enumerate(EXPORTS):
        raw_events(spark, [ROWS[i] for i in places]).coalesce(1).write.parquet(f"{folder}/{k}")
    raw_events(spark, ROWS).coalesce(1).write.option("header", True).option("escape", '"').csv(f"{folder}/all.csv")
    return folder


def content(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[0])


@pytest.fixture(scope="module")
def whole(spark, exports):
    table = f"{shared_work_dir(spark)}/whole-log"
    return content(event_table.merge_export(spark, table, f"{exports}/all.csv", "csv"))


def test_csv_export(whole):
    assert [r[0] for r in whole] == [1, 2, 3, 4, 5, 6]
    first = whole[0]
    assert first[5] == "psp-c" and first[9] == 'said "no",\nthen hung up'
    assert [str(r[-1]) for r in whole] == ["2026-03-01", "2026-03-02", "2026-03-02", "None", "None", "2026-03-01"]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0, 1)])
def test_any_order_of_exports(spark, exports, whole, order):
    table = f"{shared_work_dir(spark)}/order-{'-'.join(map(str, order))}"
    for k in order:
        merged = event_table.merge_export(spark, table, f"{exports}/{k}")
    assert content(merged) == whole


def test_only_touched_dates_are_rewritten(spark, exports):
    table = f"{shared_work_dir(spark)}/touched"
    for k in (0, 1):
        event_table.merge_export(spark, table, f"{exports}/{k}")
    last, before = event_table.current_versions(spark, table)
    event_table.merge_export(spark, table, f"{exports}/1")
    assert event_table.current_versions(spark, table) == (last, before)
    event_table.merge_export(spark, table, f"{exports}/2")
    now = event_table.current_versions(spark, table)[1]
    assert [str(date) for date in now if now[date] != before[date]] == ["2026-03-01"]


def test_only_new_attempts_are_laid_out(spark, exports, monkeypatch):
    stored = []
    keep = event_table.stored_once
    monkeypatch.setattr(event_table, "stored_once", lambda df, name: stored.append(keep(df, name)) or stored[-1])
    for k in (0, 1, 1):
        event_table.merge_export(spark, f"{shared_work_dir(spark)}/new-only", f"{exports}/{k}")
    assert [sorted(r.event_id for r in df.collect()) for df in stored] == [[1, 2], [3, 4, 5], []]


def test_failed_merge_leaves_the_table_readable(spark, exports, whole, monkeypatch):
    table = f"{shared_work_dir(spark)}/failing"
    old = content(event_table.merge_export(spark, table, f"{exports}/0"))
    taken = next(iter(event_table.current_versions(spark, table)[1].values()))
    with monkeypatch.context() as patch:
        # Files of this version exist already, so writing them fails.
        patch.setattr(event_table, "uuid", types.SimpleNamespace(uuid4=lambda: types.SimpleNamespace(hex=taken)))
        with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
            event_table.merge_export(spark, table, f"{exports}/1")
    assert content(event_table.read_event_table(spark, table)) == old
    for k in (1, 2):
        merged = event_table.merge_export(spark, table, f"{exports}/{k}")
    assert content(merged) == whole


def test_merge_stopped_before_it_was_recorded(spark, exports):
    table = f"{shared_work_dir(spark)}/stopped"
    merged = event_table.merge_export(spark, table, f"{exports}/0")
    old = content(merged)
    merged.where("event_id = 1").write.partitionBy("event_date").parquet(f"{table}/events/version=unrecorded")
    assert content(event_table.read_event_table(spark, table)) == old
