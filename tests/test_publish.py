"""Publishing to chosen paths, from URLs and from files; all pages are made up."""

import os

import pytest

from maltlake import publish


def _serve(folder, pages):
    os.makedirs(folder, exist_ok=True)
    for name, body in pages.items():
        with open(f"{folder}/{name}", "w") as file:
            file.write(body)
    return [(f"file://{folder}/{name}",) for name in pages]


GOOD = {"page1.json": '[{"id":"a","city":" x "},{"id":"b","city":"X"},{"id":""}]', "page2.json": '[\n {"id": "c", "latitude": 1.50}\n]'}


def test_array_files_become_dated_silver(spark, scratch):
    tree, silver = f"{scratch}/tree", f"{scratch}/silver"
    with pytest.raises(FileNotFoundError):
        publish.bronze_files_to_silver(spark, tree, silver)
    os.makedirs(tree)
    with pytest.raises(FileNotFoundError):
        publish.bronze_files_to_silver(spark, tree, silver)
    _serve(f"{tree}/2025/1/9", GOOD)
    _serve(f"{tree}/2025/01/10", {"a.json": '[{"id":"d","city":"old"}]', "b.json": "[]"})
    rows = lambda df: sorted((str(r.INGEST_DATE), r.ID, r.CITY, r.LATITUDE) for r in df.collect())
    first = rows(publish.bronze_files_to_silver(spark, tree, silver))
    assert first == [("2025-01-09", "a", "X", 0.0), ("2025-01-09", "b", "X", 0.0), ("2025-01-09", "c", "UNKNOWN", 1.5), ("2025-01-10", "d", "OLD", 0.0)]
    _serve(f"{tree}/2025/01/10", {"a.json": '[{"id":"e","city":"new"}]'})
    assert rows(publish.bronze_files_to_silver(spark, tree, silver, "2025-01-10")) == first[:3] + [("2025-01-10", "e", "NEW", 0.0)]


@pytest.mark.parametrize("folder, body", [("2025/1/9", '[{"id":"a"'), ("2025/1/9", ""), ("2025/1/9", '[{"id":"a"}] x'), ("other", "[{}]")])
def test_a_broken_file_fails_the_job_and_keeps_silver(spark, scratch, folder, body):
    _serve(f"{scratch}/tree/2025/1/8", GOOD)
    publish.bronze_files_to_silver(spark, f"{scratch}/tree", f"{scratch}/silver")
    _serve(f"{scratch}/tree/{folder}", {"broken.json": body})
    with pytest.raises(Exception):
        publish.bronze_files_to_silver(spark, f"{scratch}/tree", f"{scratch}/silver")
    assert spark.read.parquet(f"{scratch}/silver").count() == 3
