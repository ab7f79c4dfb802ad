"""The first records of a feed, found without reading any page behind them."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.operators import feed


class Boundary(NamedTuple):
    """The page with the last record wanted, and how many of its records are wanted."""
    crawl_id: int
    page: int
    records: int


def find_boundary(pages: DataFrame, limit: int) -> Boundary | None:
    """Where the first ``limit`` records in feed order end, None if the feed has fewer.

    Reads page 0 of a crawl first.  A page holds at most ``page.size`` records, so that many
    records short of the limit take at least so many more pages, which the next step reads
    together.  Without a size, steps are single pages.  Crawls are taken in order, and only
    the column of their ids is read to find the next one.
    """
    wanted, crawl = limit, None
    while True:
        later = pages if crawl is None else pages.where(F.col("crawl_id") > crawl)
        crawl = later.agg(F.min("crawl_id")).first()[0]
        if crawl is None:
            return None
        first, step, goes_on = 0, 1, True
        while goes_on:
            window = pages.where((F.col("crawl_id") == crawl) & F.col("page").between(first, first + step - 1))
            size = F.try_variant_get("doc", "$.page.size", "bigint")
            read = {r["page"]: r for r in feed.used_pages(window).where("good").select("page", "last", "n_records", size.alias("size")).collect()}
            for page in range(first, first + step):
                if page not in read:
                    goes_on = False
                    break
                found = read[page]["n_records"]
                if found >= wanted:
                    return Boundary(crawl, page, wanted)
                wanted -= found
                if read[page]["last"]:
                    goes_on = False
                    break
            else:
                first, size = first + step, read[first]["size"]
                step = -(-wanted // size) if size and size > 0 else 1


def pages_upto(pages: DataFrame, boundary: Boundary) -> DataFrame:
    """Landed pages up to the boundary, by a filter that the scan can use."""
    return pages.where((F.col("crawl_id") < boundary.crawl_id)
                       | (F.col("crawl_id") == boundary.crawl_id) & (F.col("page") <= boundary.page))


def records_upto(records: DataFrame, boundary: Boundary) -> DataFrame:
    """Records of ``pages_upto`` up to the last one wanted."""
    on_it = (F.col("crawl_id") == boundary.crawl_id) & (F.col("page") == boundary.page)
    last = records.where(on_it).select("pos").orderBy("pos").limit(boundary.records).agg(F.max("pos")).first()[0]
    return records.where(~on_it | (F.col("pos") <= last))
