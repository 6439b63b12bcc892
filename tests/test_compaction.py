"""Merging small files: no row changes, and a stopped run loses none."""

from collections import Counter

import pytest

from maltlake.schema import LOCATION_KEYS, SILVER_COLUMNS, SILVER_SCHEMA
from maltlake.sources import compaction, storage


def _append(spark, path, lots=4):
    for lot in range(lots):
        places = [("A", "007", "X/Y"), ("A", "7", "50%"), ("B", None, "Ō = é"), ("B", None, None)]
        rows = [[f"{lot}-{i % 5}", *"n" * 7, 1.5, None, *"p" * 3, *place] for i in range(6) for place in places[:2 + lot % 3]]
        spark.createDataFrame(rows, SILVER_SCHEMA).coalesce(1).write.mode("append").partitionBy(*LOCATION_KEYS).parquet(path)


def _rows(spark, path):
    return Counter(map(tuple, storage.scan_partitioned(spark, path, SILVER_SCHEMA).select(*SILVER_COLUMNS).collect()))


def test_small_files_are_merged_and_rows_stay(spark, scratch):
    path = f"{scratch}/silver 1%2"  # a folder whose name needs escapes
    _append(spark, path)
    before, files = _rows(spark, path), compaction.data_files(spark, path).count()
    assert compaction.compact(spark, path, step_files=3) > 0
    assert _rows(spark, path) == before
    left = compaction.data_files(spark, path).count()
    assert left == 4 < files
    counted = compaction.with_file_counts(storage.scan_partitioned(spark, path, SILVER_SCHEMA))
    assert {r.FILES for r in counted.collect()} == {1} and counted.count() == sum(before.values())
    assert compaction.compact(spark, path) == 0 and _rows(spark, path) == before
    _append(spark, path, 1)
    assert compaction.compact(spark, path) > 0 and compaction.data_files(spark, path).count() == 4


def test_a_partition_above_the_limit_keeps_several_files(spark, scratch):
    _append(spark, f"{scratch}/silver")
    before, sizes = _rows(spark, f"{scratch}/silver"), [r.bytes for r in compaction.data_files(spark, f"{scratch}/silver").collect()]
    assert compaction.compact(spark, f"{scratch}/silver", file_bytes=2 * max(sizes)) > 0
    folders = Counter(r.folder for r in compaction.data_files(spark, f"{scratch}/silver").collect())
    assert max(folders.values()) == 2 and _rows(spark, f"{scratch}/silver") == before


@pytest.mark.parametrize("step", ["before the journal", "before any move", "between new and old files", "among the old files"])
def test_a_stopped_run_loses_no_row_and_the_next_one_completes_it(spark, scratch, monkeypatch, step):
    path = f"{scratch}/silver"
    _append(spark, path)
    before = _rows(spark, path)
    exchange, move, moved = compaction._exchange, compaction._move, []

    def stop(*args):
        raise InterruptedError(step)

    def move_until(spark, source, target):
        out = "/old/" in target
        if out and (step == "between new and old files" or len(moved) >= 2):
            stop()
        moved.extend([source] * out)
        move(spark, source, target)

    if step == "before the journal":
        address = compaction._address
        monkeypatch.setattr(compaction, "_address", lambda spark, p: stop() if p == path else address(spark, p))
    elif step == "before any move":
        monkeypatch.setattr(compaction, "_exchange", stop)
    else:
        monkeypatch.setattr(compaction, "_move", move_until)
    with pytest.raises(InterruptedError):
        compaction.compact(spark, path)
    assert not before - _rows(spark, path)  # nothing is missing, though rows may show twice
    monkeypatch.undo()
    assert compaction._exchange is exchange
    compaction.compact(spark, path)
    assert _rows(spark, path) == before and compaction.data_files(spark, path).count() == 4


def test_moving_a_file_takes_few_calls_to_the_jvm(spark, scratch, monkeypatch):
    _append(spark, f"{scratch}/silver")
    files = [r.file for r in compaction.data_files(spark, f"{scratch}/silver").collect()]
    client, calls = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command
    compaction._move(spark, files[0], f"{files[0]}.moved")
    monkeypatch.setattr(client, "send_command", lambda *a, **k: calls.append(a) or send(*a, **k))
    for file in files[1:]:
        compaction._move(spark, file, f"{file}.moved")
    monkeypatch.undo()
    assert len(calls) <= 20 * len(files[1:])
    assert compaction.data_files(spark, f"{scratch}/silver").count() == 0


def test_missing_tables_and_empty_paths_are_errors(spark, scratch):
    with pytest.raises(ValueError):
        compaction.compact(spark, " ")
    with pytest.raises(FileNotFoundError):
        compaction.compact(spark, f"{scratch}/none")
