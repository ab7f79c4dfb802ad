"""The remote term service: paged listings and lookups of parent links, with retries.

A transport answers the requests.  ``Http`` asks the live service, ``Recorded`` repeats
answers that were kept in tables, so that a load can be replayed or tested without a
network.  For each listing or link a transport opens a session with three methods:
``ask`` returns a status (0 when no answer came) and a body, ``wait`` pauses for some
seconds, and ``now`` is the time of the last answer.

A listing is paged in order, since only a page tells whether there is a next one, so one
task reads one listing.  Links don't depend on each other and spread over all tasks.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import chain, count, groupby, islice
from typing import Any, NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

#: Requests for one page or link, at most.
TRIES = 3
NOT_FOUND, THROTTLED = 404, 429
_TIME = pa.timestamp("us")
PAGE_ANSWERS = ("crawl_id long, ontology string, page int, attempt int, status int, backoff_s int, fetched_at timestamp_ntz, "
                "final boolean, body string")
LINK_ANSWERS = "url string, attempt int, status int, fetched_at timestamp_ntz, body string"
_PAGE_SCHEMA = pa.schema([("crawl_id", pa.int64()), ("ontology", pa.string()), ("page", pa.int32()), ("attempt", pa.int32()),
                          ("status", pa.int32()), ("backoff_s", pa.int32()), ("fetched_at", _TIME), ("final", pa.bool_()),
                          ("body", pa.string())])
_LINK_SCHEMA = pa.schema([("url", pa.string()), ("attempt", pa.int32()), ("status", pa.int32()), ("fetched_at", _TIME),
                          ("body", pa.string())])
#: Answers that a task returns at once.
_ROWS = 100


class Session(Protocol):
    def ask(self, *request: int) -> tuple[int, str | None]: ...
    def wait(self, seconds: float) -> None: ...
    def now(self) -> dt.datetime: ...


class Transport(Protocol):
    """Tasks get a copy.  The first two methods run on the driver and may add columns that tasks need."""

    #: Links that a task looks up at the same time.
    connections: int

    def for_listings(self, listings: DataFrame) -> DataFrame: ...
    def for_links(self, urls: DataFrame) -> DataFrame: ...

    def listing(self, rows: Iterator[dict[str, Any]]) -> Session:
        """A session for ``ask(page, attempt)`` on the listing that the rows describe."""

    def link(self, row: dict[str, Any]) -> Session:
        """A session for ``ask(attempt)`` on the link of the row."""


# ---------------------------------------------------------------- transports

class _Request:
    def __init__(self, http: "Http", url_of: Callable[..., str]):
        self.http, self.url_of = http, url_of
        self.wait = http.sleep

    def ask(self, *request: int) -> tuple[int, str | None]:
        try:
            with self.http.open(self.url_of(*request), timeout=self.http.timeout) as answer:
                return answer.status, answer.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as refused:
            return refused.code, None
        except OSError:
            return 0, None

    def now(self) -> dt.datetime:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class Http:
    """The live service at ``base``, such as https://host/api."""

    def __init__(self, base: str, connections: int = 8, timeout: float = 30,
                 open: Callable = urllib.request.urlopen, sleep: Callable[[float], None] = time.sleep):
        self.base, self.connections, self.timeout, self.open, self.sleep = base.rstrip("/"), connections, timeout, open, sleep

    def for_listings(self, listings: DataFrame) -> DataFrame:
        return listings

    def for_links(self, urls: DataFrame) -> DataFrame:
        return urls

    def listing(self, rows: Iterator[dict[str, Any]]) -> Session:
        ontology = next(rows)["ontology"]
        return _Request(self, lambda page, attempt: f"{self.base}/ontologies/{ontology}/terms?page={page}")

    def link(self, row: dict[str, Any]) -> Session:
        return _Request(self, lambda attempt: row["url"])


class _Replay:
    """Answers from rows in the order of their requests; time passes only by waiting and asking."""

    def __init__(self, answers: Iterable[tuple[tuple[int, ...], int, str | None]], start: dt.datetime):
        self.answers, self.time = iter(answers), start
        self.next = next(self.answers, None)

    def ask(self, *request: int) -> tuple[int, str | None]:
        self.time += dt.timedelta(milliseconds=1)
        while self.next and self.next[0] < request:
            self.next = next(self.answers, None)
        return self.next[1:] if self.next and self.next[0] == request else (0, None)

    def wait(self, seconds: float) -> None:
        self.time += dt.timedelta(seconds=seconds)

    def now(self) -> dt.datetime:
        return self.time


class Recorded:
    """Answers kept in tables: by crawl_id, page and attempt for listings, by url and attempt for links.

    A request without a row gets no answer; identical rows count once.
    """

    connections = 1

    def __init__(self, start: dt.datetime, listings: DataFrame | None = None, links: DataFrame | None = None):
        self.start, self.listings, self.links = start, listings, links

    def __getstate__(self) -> dict[str, Any]:
        return {"start": self.start}

    def known_listings(self) -> DataFrame:
        """``crawl_id`` and ``ontology`` (the smallest it has) of every recorded listing."""
        return self.listings.groupBy("crawl_id").agg(F.min("ontology").alias("ontology"))

    def for_listings(self, listings: DataFrame) -> DataFrame:
        replies = self.listings.select("crawl_id", "page", "attempt", F.coalesce("status", F.lit(0)).alias("status"), "body")
        return listings.join(replies.where("page >= 0 AND attempt > 0"), "crawl_id", "left")

    def for_links(self, urls: DataFrame) -> DataFrame:
        reply = F.struct("attempt", F.coalesce("status", F.lit(0)).alias("status"), "body")
        replies = self.links.where(F.col("attempt").between(1, TRIES)).groupBy("url").agg(F.sort_array(F.collect_set(reply)).alias("replies"))
        return urls.join(replies, "url", "left")

    def listing(self, rows: Iterator[dict[str, Any]]) -> Session:
        return _Replay((((r["page"], r["attempt"]), r["status"], r["body"]) for r in rows if r["page"] is not None), self.start)

    def link(self, row: dict[str, Any]) -> Session:
        return _Replay((((r["attempt"],), r["status"], r["body"]) for r in row["replies"] or ()), self.start)


# ---------------------------------------------------------------- retry rules

class _RepeatedKey(ValueError):
    pass


def _object(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise _RepeatedKey
    return found


def _refuse(constant: str) -> None:
    raise ValueError(constant)


def parse_object(body: str | None) -> dict[str, Any] | None:
    """The JSON object in a body, None if it holds none or repeats a key."""
    try:
        found = json.loads(body or "", object_pairs_hook=_object, parse_constant=_refuse)
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


def _goes_on(page: dict[str, Any]) -> bool:
    """Whether a page has terms and does not say that it is the last."""
    def at(*path: str) -> Any:
        value: Any = page
        for key in path:
            value = value.get(key) if isinstance(value, dict) else None
        return value

    terms, number, total = at("_embedded", "terms"), at("page", "number"), at("page", "totalPages")
    last = type(number) is int and type(total) is int and 0 < total <= number + 1
    return isinstance(terms, list) and bool(terms) and not last


class PageAnswer(NamedTuple):
    page: int
    attempt: int
    status: int
    backoff_s: int
    fetched_at: dt.datetime
    final: bool
    body: str | None


def read_listing(session: Session) -> Iterator[PageAnswer]:
    """Every answer to the requests for a listing, page by page.

    A page is asked for again after 1, 2 and 4 seconds, or twice that when the service is
    throttled, unless it refuses the request.  ``final`` marks the last answer for a page.
    The listing ends with a page that failed, has no terms or says that it is the last.
    """
    for page in count():
        for attempt in range(1, TRIES + 1):
            status, body = session.ask(page, attempt)
            found = parse_object(body) if 200 <= status < 400 else None
            done = found is not None or 400 <= status < 500 and status != THROTTLED
            pause = 0 if done else (2 if status == THROTTLED else 1) << attempt - 1
            yield PageAnswer(page, attempt, status, pause, session.now(), done or attempt == TRIES, body)
            if done:
                break
            if attempt < TRIES:
                session.wait(pause)
        if found is None or not _goes_on(found):
            return


def read_link(session: Session) -> Iterator[tuple[int, int, dt.datetime, str | None]]:
    """Every answer for a link, until the service has it (200) or says that there is none (404)."""
    for attempt in range(1, TRIES + 1):
        status, body = session.ask(attempt)
        yield attempt, status, session.now(), body
        if status in (200, NOT_FOUND):
            return
        if attempt < TRIES:
            session.wait((2 if status == THROTTLED else 1) << attempt - 1)


# ---------------------------------------------------------------- Spark side

def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for values in zip(*batch.columns):
            yield {name: v.as_py() for name, v in zip(batch.schema.names, values)}


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, _ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def fetch_listings(listings: DataFrame, transport: Transport) -> DataFrame:
    """Every answer to the requests for the listings (``crawl_id``, ``ontology``), one row per request.

    Land the result before anything reads it: each evaluation asks the service again.
    """
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answers() -> Iterator[tuple]:
            for crawl_id, rows in groupby(_rows(batches), lambda row: row["crawl_id"]):
                first = next(rows)
                for answer in read_listing(transport.listing(chain([first], rows))):
                    yield crawl_id, first["ontology"], *answer
        return _batches(answers(), _PAGE_SCHEMA)

    requests = transport.for_listings(listings)
    order = [c for c in ("crawl_id", "page", "attempt") if c in requests.columns]
    return requests.repartition("crawl_id").sortWithinPartitions(*order).mapInArrow(fetch, PAGE_ANSWERS)


def look_up_links(links: DataFrame, transport: Transport) -> DataFrame:
    """Every answer to the lookups of the distinct ``url``s of ``links``, one row per request.

    Land the result before anything reads it: each evaluation asks the service again.
    """
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def one(row: dict[str, Any]) -> list[tuple]:
            return [(row["url"], *answer) for answer in read_link(transport.link(row))]

        def answers() -> Iterator[tuple]:
            rows = _rows(batches)
            if transport.connections == 1:
                yield from chain.from_iterable(map(one, rows))
                return
            with ThreadPoolExecutor(transport.connections) as pool:
                while some := list(islice(rows, 10 * transport.connections)):
                    yield from chain.from_iterable(pool.map(one, some))
        return _batches(answers(), _LINK_SCHEMA)

    urls = links.select("url").where("url IS NOT NULL").distinct()
    return transport.for_links(urls).mapInArrow(look_up, LINK_ANSWERS)


class _Listing(InputPartition):
    def __init__(self, crawl_id: int, ontology: str):
        self.crawl_id, self.ontology = crawl_id, ontology


class ListingReader(DataSourceReader):
    """One partition per listing."""

    def __init__(self, listings: list[tuple[int, str]], transport: Transport):
        self.listings, self.transport = listings, transport

    def partitions(self) -> list[InputPartition]:
        return [_Listing(*listing) for listing in self.listings]

    def read(self, partition: _Listing) -> Iterator[tuple]:
        row = {"crawl_id": partition.crawl_id, "ontology": partition.ontology}
        for answer in read_listing(self.transport.listing(iter([row]))):
            yield partition.crawl_id, partition.ontology, *answer


class TermListings(DataSource):
    """The live service as a table: ``spark.dataSource.register(TermListings)``, then

        spark.read.format("term_listings").option("url", "https://host/api")
             .option("ontologies", "efo,hp").option("first_crawl_id", 7).load()

    Crawl ids count up from ``first_crawl_id`` (1 by default) in the order of the ontologies.
    """

    @classmethod
    def name(cls) -> str:
        return "term_listings"

    def schema(self) -> str:
        return PAGE_ANSWERS

    def transport(self) -> Transport:
        return Http(self.options["url"])

    def reader(self, schema: Any) -> DataSourceReader:
        names = [name.strip() for name in self.options["ontologies"].split(",")]
        return ListingReader(list(enumerate(names, int(self.options.get("first_crawl_id", 1)))), self.transport())
