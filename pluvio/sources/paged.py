"""The regional feeds as a Spark data source that follows continuation tokens.

A feed answers a request for a unit (region and date) with its first page, and a request with the
token of a page with the page after it.  ``paged_feed`` asks for one unit per task and yields a
chain once it has ended, so a unit is read whole or not at all::

    spark.dataSource.register(PagedFeed)
    pages = spark.read.format("paged_feed").load(folder)

The transport here is a folder of files, ``FolderFeed``, as a feed without a network.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from pluvio.plans.snapshots import COMPLETE, write_run
from pluvio.sources.pages import PAGE_KEY, UNIT, parsed_pages, effective_pages

PAGE_ROWS = "region string, request_date date, page_no int, body string, failure string"


class BrokenChain(Exception):
    """A unit whose pages cannot be followed to the end; the text is the reason."""


def continuation(body: str | None) -> str | None:
    """The token of a page, None on the last one."""
    try:
        data = json.loads(body or "")["data"]
        sound = isinstance(data["stations"], list) and isinstance(data["readings"], list)
    except (ValueError, KeyError, TypeError):
        sound = False
    if not sound:
        raise BrokenChain("unparsable")
    token = data.get("paginationToken")
    return token if token is None or isinstance(token, str) else json.dumps(token)


def follow_tokens(request: Callable[[str | None], str | None]) -> list[str]:
    """The bodies of a chain of pages, each requested with the token of the page before.

    ``request`` raises LookupError for a page that the feed does not have.
    """
    bodies, received, token = [], set(), None
    while True:
        try:
            body = request(token)
        except LookupError:
            raise BrokenChain("missing") from None
        token = continuation(body)
        bodies.append(body)
        if not token:
            return bodies
        if token in received:
            raise BrokenChain("repeated_token")
        received.add(token)


@dataclass
class Unit(InputPartition):
    """A region and date that a feed serves, and the folder of its pages."""

    folder: str


class FolderFeed:
    """A feed that serves the pages which ``publish_pages`` put into a folder."""

    def __init__(self, path: str):
        from pyarrow import fs

        self.files, self.path = fs.FileSystem.from_uri(path)

    def _names(self, folder: str) -> list[str]:
        from pyarrow import fs

        return [x.base_name for x in self.files.get_file_info(fs.FileSelector(folder, allow_not_found=True))]

    def newest(self) -> int:
        """The number of the newest complete publication, 0 before the first."""
        runs = [x for x in self._names(self.path) if x.startswith("run=") and COMPLETE in self._names(f"{self.path}/{x}")]
        return max((int(x.removeprefix("run=")) for x in runs), default=0)

    def units(self, after: int, upto: int) -> list[Unit]:
        """What the publications after one and up to another hold; those that failed hold nothing."""
        folders = [f"{self.path}/run={n}" for n in range(after + 1, upto + 1)]
        names = {folder: self._names(folder) for folder in folders}
        return [Unit(f"{f}/{x}") for f in folders if COMPLETE in names[f] for x in sorted(names[f]) if x.startswith("unit=")]

    def open(self, unit: Unit) -> tuple[str, dt.date, Callable[[str | None], str | None]]:
        """The region and date of a unit, and the function that answers requests for its pages."""
        from pyarrow import parquet

        names = [x for x in self._names(unit.folder) if x.endswith(".parquet")]
        rows = [r for x in names for r in parquet.ParquetFile(self.files.open_input_file(f"{unit.folder}/{x}")).read().to_pylist()]
        bodies = {r["page_no"]: r["body"] for r in rows if r["page_no"] is not None}
        after: dict[str, int] = {}
        for r in sorted((r for r in rows if r["token"]), key=lambda r: r["page_no"]):
            after.setdefault(r["token"], r["page_no"] + 1)
        return rows[0]["region"], rows[0]["request_date"], lambda token: bodies[after[token] if token else 0]


def publish_pages(pages: DataFrame, path: str) -> None:
    """Put the effective pages of all landed units into a folder for ``FolderFeed`` to serve.

    Each call adds a publication; a unit that is published again is read again.
    """
    tokens = parsed_pages(pages).select(*PAGE_KEY, F.col("doc.data.paginationToken").alias("token"))
    served = effective_pages(pages).select(*PAGE_KEY, "body").join(tokens, PAGE_KEY)
    rows = pages.select(*UNIT).distinct().join(served, UNIT, "left")
    unit = F.sha2(F.concat_ws(" ", F.col("request_date").cast("string"), "region"), 256)
    write_run(rows.withColumn("unit", unit).repartition("unit"), path, "unit")


class PagedFeed(DataSource):
    """Pages of all units of a feed: region, request_date, page_no, body and failure.

    A unit whose chain is broken gives one row without a page, with the reason in ``failure``:
    ``missing`` (the page asked for does not exist), ``unparsable`` or ``repeated_token``.  Read as a
    stream, the source gives each publication once.
    """

    @classmethod
    def name(cls) -> str:
        return "paged_feed"

    def schema(self) -> str:
        return PAGE_ROWS

    def reader(self, schema) -> FeedReader:
        return FeedReader(self.options["path"])

    def streamReader(self, schema) -> FeedStreamReader:
        return FeedStreamReader(self.options["path"])


class _UnitReader:
    def __init__(self, path: str):
        self.path = path

    def read(self, partition: Unit) -> Iterator[tuple]:
        region, date, request = FolderFeed(self.path).open(partition)
        try:
            bodies = follow_tokens(request)
        except BrokenChain as broken:
            yield region, date, None, None, str(broken)
            return
        for page_no, body in enumerate(bodies):
            yield region, date, page_no, body, None


class FeedReader(_UnitReader, DataSourceReader):
    def partitions(self) -> list[Unit]:
        feed = FolderFeed(self.path)
        return feed.units(0, feed.newest())


class FeedStreamReader(_UnitReader, DataSourceStreamReader):
    """Offsets are numbers of publications."""

    def initialOffset(self) -> dict:
        return {"publication": 0}

    def latestOffset(self) -> dict:
        return {"publication": FolderFeed(self.path).newest()}

    def partitions(self, start: dict, end: dict) -> list[Unit]:
        return FolderFeed(self.path).units(start["publication"], end["publication"])
