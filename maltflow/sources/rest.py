"""Reading a paged JSON endpoint as a table, fetched by the executors.

``rest_source(spark, url, pages)`` returns one row per requested page:
``(page_id, run_id, page, url, requested_at, http_status, content_type, body)``,
the layout of ``feed_pages``.  Each page is its own input partition, so pages
are fetched in parallel on the executors, never through the driver.  HTTP
errors and bad bodies are recorded, not raised: the landing job decides what
a run may land.  The URL may hold a ``{page}`` placeholder; ``file://`` URLs
work too.
"""

from __future__ import annotations

import datetime as dt
import http.client
import urllib.error
import urllib.request
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = (
    "page_id bigint, run_id bigint, page int, url string, requested_at timestamp, "
    "http_status int, content_type string, body string"
)


def fetch(url: str, timeout: float) -> tuple[int, str | None, str]:
    """(status, content type, body) of an address; status 0 and the reason when nothing answers."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            content_type = resp.headers.get("Content-Type") if resp.headers else None
            return getattr(resp, "status", None) or 200, content_type, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return e.code, e.headers.get("Content-Type") if e.headers else None, e.read().decode("utf-8", errors="replace")
    except (OSError, ValueError, http.client.HTTPException) as e:
        return 0, None, str(e)


class _Page(InputPartition):
    def __init__(self, page: int):
        super().__init__(page)
        self.page = page


class FeedPagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.pages = int(options.get("pages", "1"))
        self.run_id = int(options.get("run_id", "0"))
        self.timeout = float(options.get("timeout", "30"))

    def partitions(self):
        return [_Page(p) for p in range(1, self.pages + 1)]

    def read(self, partition):
        page = partition.page
        url = self.url.format(page=page) if "{page}" in self.url else self.url
        requested_at = dt.datetime.now(dt.timezone.utc)
        status, content_type, body = fetch(url, self.timeout)
        yield (uuid.uuid4().int >> 65, self.run_id, page, url, requested_at, status, content_type, body)


class FeedPagesSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "maltflow_feed_pages"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FeedPagesReader(self.options)


def rest_source(spark: SparkSession, url: str, pages: int = 1, run_id: int = 0, timeout: float = 30.0) -> DataFrame:
    """The pages of a JSON endpoint, one row per page, in the feed_pages layout."""
    spark.dataSource.register(FeedPagesSource)
    return (
        spark.read.format(FeedPagesSource.name())
        .option("url", url).option("pages", str(pages)).option("run_id", str(run_id)).option("timeout", str(timeout))
        .load()
    )
