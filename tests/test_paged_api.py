"""Crawling a directory page by page, over files that answer like an API (made-up records)."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from maltlake.sources import paged_api


def _serve(folder, pages, empty=40):
    Path(folder).mkdir(exist_ok=True)
    for n in range(1, empty):
        records = [{"id": f"{n}-{i}", "name": "A\nB", "latitude": 41.50} for i in range(pages[n - 1])] if n <= len(pages) else []
        Path(folder, f"{n}.json").write_text(json.dumps(records, indent=n % 2 or None))
    return f"file://{folder}/{{page}}.json"


def _crawl(spark, scratch, address):
    found = paged_api.crawl(spark, address, f"{scratch}/pages", f"{scratch}/checkpoint", pages_per_task=3)
    return sorted((r.page, r.id) for r in found.collect())


def test_a_crawl_ends_at_the_first_empty_page_and_goes_on_later(spark, scratch):
    pages = [3, 1, 2, 3, 3, 1, 3]  # short pages do not end it
    want = [(n, f"{n}-{i}") for n, size in enumerate(pages, 1) for i in range(size)]
    address = _serve(f"{scratch}/api", pages)
    assert _crawl(spark, scratch, address) == want
    assert _crawl(spark, scratch, address) == want
    _serve(f"{scratch}/api", [*pages, 2, 2])
    assert _crawl(spark, scratch, address) == want + [(8, "8-0"), (8, "8-1"), (9, "9-0"), (9, "9-1")]
    at_once = spark.read.format("paged_api").options(address=address).load()
    assert sorted(r.page for r in at_once.collect()) == list(range(1, 10))


@pytest.mark.parametrize("broken", ["", "{}", "<html>"])
def test_a_broken_page_fails_the_crawl_and_is_fetched_again(spark, scratch, broken):
    address, page = _serve(f"{scratch}/api", [1] * 7), Path(f"{scratch}/api/5.json")
    whole = page.read_text()
    page.write_text(broken)
    with pytest.raises(PySparkException):
        _crawl(spark, scratch, address)
    page.write_text(whole)
    assert _crawl(spark, scratch, address) == [(n, f"{n}-0") for n in range(1, 8)]


def test_an_empty_directory_and_a_missing_address(spark, scratch):
    assert _crawl(spark, scratch, _serve(f"{scratch}/api", [])) == []
    with pytest.raises(ValueError):
        paged_api.crawl(spark, " ", f"{scratch}/p", f"{scratch}/c")
    assert paged_api.Directory("http://x.example/b?per_page=50").url(3) == "http://x.example/b?per_page=50&page=3"
