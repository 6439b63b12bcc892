"""A whole directory from its address: pages are asked for by number until the first empty one.

``PagedApi`` is a Spark data source, so the executors fetch the pages, a few to
a task, and a stream keeps the number of the next page in its checkpoint.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.request
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from maltlake.sources import api
from maltlake.sources.storage import require_paths

PAGES = "page int, url string, fetched_at timestamp_ntz, body string"


class Directory:
    """An API that answers page numbers from 1 with JSON arrays, and with ``[]`` from some page on."""

    def __init__(self, address: str, timeout: float = 30.0):
        self.address, self.timeout = address, timeout

    def url(self, page: int) -> str:
        if "{page}" in self.address:
            return self.address.replace("{page}", str(page))
        return f"{self.address}{'&' if '?' in self.address else '?'}page={page}"

    def get(self, page: int) -> tuple[str, bool]:
        """The page's body, and whether it holds any record; an HTTP error or a body that is no JSON array is an error."""
        with urllib.request.urlopen(self.url(page), timeout=self.timeout) as response:
            body = response.read().decode("utf-8")
        records = json.loads(body)
        if not isinstance(records, list):
            raise ValueError(f"the body of {self.url(page)} is not a JSON array")
        return body, bool(records)

    def end(self) -> int:
        """The number of the first empty page, found with few requests: by doubling steps, then by halving them."""
        full, empty = 0, 1
        while self.get(empty)[1]:
            full, empty = empty, 2 * empty
        while empty - full > 1:
            middle = (full + empty) // 2
            full, empty = (middle, empty) if self.get(middle)[1] else (full, middle)
        return empty


class PagedApi(DataSource):
    """Format ``paged_api``: one row per page, up to the first empty one.

    Options: ``address``, with ``{page}`` where the number goes (else it is added as
    the parameter ``page``), ``pages_per_task`` (20) and ``timeout`` in seconds (30).
    """

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return PAGES

    def reader(self, schema) -> PagedReader:
        return PagedReader(self.options)

    def streamReader(self, schema) -> PagedStreamReader:
        return PagedStreamReader(self.options)


class _Pages:
    def __init__(self, options: dict[str, str]):
        if not options.get("address", "").strip():
            raise ValueError("address must be given")
        self.directory = Directory(options["address"], float(options.get("timeout", 30)))
        self.per_task = int(options.get("pages_per_task", 20))

    def _split(self, start: int, end: int) -> list[InputPartition]:
        return [InputPartition(range(p, min(end, p + self.per_task))) for p in range(start, end, self.per_task)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for page in partition.value:
            yield page, self.directory.url(page), dt.datetime.now(), self.directory.get(page)[0]


class PagedReader(_Pages, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return self._split(1, self.directory.end())


class PagedStreamReader(_Pages, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"page": 1}

    def latestOffset(self) -> dict:
        return {"page": self.directory.end()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self._split(start["page"], end["page"])


def crawl(spark: SparkSession, address: str, pages_path: str, checkpoint: str, **options) -> DataFrame:
    """Fetch every page not yet delivered into the table at ``pages_path``; returns the records of all pages.

    ``checkpoint`` keeps the number of the next page.  A run that is stopped or
    fails is repeated from there, so no page is lost or stored twice.
    """
    require_paths(address=address, pages_path=pages_path, checkpoint=checkpoint)
    spark.dataSource.register(PagedApi)
    pages = spark.readStream.format("paged_api").options(address=address, **options).load()
    (pages.writeStream.format("parquet").option("path", pages_path).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return api.explode_records(spark.read.schema(PAGES).parquet(pages_path), ("page",))
