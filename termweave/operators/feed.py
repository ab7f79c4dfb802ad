"""From landed page fetches to term records.

A crawl pages through one ontology listing.  Every fetch attempt is landed, so
a page can have throttled or failed attempts, late retries and copies.  The feed
of a crawl is its pages 0, 1, 2, ... up to the first page that is not good, or
through the page that says it is the last one.

Plan shape: attempt statistics come from a body-free projection; the page body
used is picked by one aggregation on (crawl_id, page) with map-side combine; the
end of each crawl's feed is an aggregate over the small page table (no window
per crawl, which would put a whole crawl in one task); records are exploded from
the pages before that end.  These pages are listed by number first, and the parsed
bodies meet the list page by page, so they stay where the aggregation put them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions import json as J
from termweave.operators.keys import dealt_by

FEED_ORDER = ["crawl_id", "page", "pos"]

# Why a crawl's feed ended.  last_page and empty are normal ends.
NORMAL_ENDS = ("last_page", "empty")
STOPPED_ENDS = ("failed", "bad_body", "missing")


def feed_position() -> Column:
    """Comparable position of a record in feed order."""
    return F.struct(*[F.col(c) for c in FEED_ORDER])


def attempts(pages: DataFrame) -> DataFrame:
    """Distinct fetch attempts (crawl_id, page, fetched_at), without bodies."""
    return (pages.select("crawl_id", "ontology", "page", "status", "fetched_at")
            .dropDuplicates(["crawl_id", "page", "fetched_at"]))


def page_stats(pages: DataFrame) -> DataFrame:
    """Per landed (crawl_id, page): attempts, failed attempts, whether a 200 landed."""
    return (attempts(pages)
            .groupBy("crawl_id", "page")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(F.col("status") != 200).alias("failed_attempts"),
                 F.max(F.col("status") == 200).alias("has_ok"),
                 F.min("ontology").alias("ontology")))


def used_pages(pages: DataFrame) -> DataFrame:
    """The earliest status-200 body of each page, parsed, with its feed flags.

    Columns: crawl_id, page, doc (variant, NULL if the body is not a JSON object
    without repeated keys), terms (array<variant>), good, last, n_records.
    """
    used = (dealt_by(pages.where(F.col("status") == 200).select("crawl_id", "page", "body", "fetched_at"), "crawl_id", "page")
            .groupBy("crawl_id", "page")
            .agg(F.min_by("body", "fetched_at").alias("body")))
    doc = J.parse_object(F.col("body"))
    out = used.select("crawl_id", "page", doc.alias("doc"))
    terms = J.array_at(F.col("doc"), "$._embedded.terms")
    number = F.try_variant_get(F.col("doc"), "$.page.number", "bigint")
    total = F.try_variant_get(F.col("doc"), "$.page.totalPages", "bigint")
    out = out.select(
        "crawl_id", "page", "doc", terms.alias("terms"),
        F.coalesce((total > 0) & (number >= total - 1), F.lit(False)).alias("last"),
    )
    return out.select(
        "*",
        F.coalesce(F.size("terms") > 0, F.lit(False)).alias("good"),
        F.when(F.col("doc").isNull(), F.lit("bad_body"))
         .when(F.coalesce(F.size("terms") > 0, F.lit(False)), F.lit(None).cast("string"))
         .otherwise(F.lit("empty")).alias("bad_reason"),
        F.coalesce(F.size(F.filter("terms", J.is_object)), F.lit(0)).alias("n_records"),
    )


def page_table(pages: DataFrame) -> DataFrame:
    """Every landed page with attempt statistics and feed flags, no bodies."""
    flags = used_pages(pages).select("crawl_id", "page", "last", "good", "bad_reason", "n_records")
    return (page_stats(pages)
            .join(flags, ["crawl_id", "page"], "left")
            .select("crawl_id", "page", "ontology", "attempts", "failed_attempts", "has_ok",
                    F.coalesce("last", F.lit(False)).alias("last"),
                    F.coalesce("good", F.lit(False)).alias("good"),
                    F.when(~F.col("has_ok"), F.lit("failed")).otherwise(F.col("bad_reason"))
                     .alias("bad_reason"),
                    F.coalesce("n_records", F.lit(0)).alias("n_records")))


def feed_ends(pages_tbl: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """Where each crawl's feed ends.

    Columns: crawl_id, ontology, feed_pages (the feed is pages 0..feed_pages-1),
    end_page (first page after the feed, NULL after a last page), end_reason.
    Candidates are bad pages, the page after a last page and the first page
    number that never landed; the smallest wins, a last page first on a tie.

    ``landed`` (crawl_id, page, ontology per landed page, e.g. ``page_stats``)
    lets the gap and crawl lists come from a body-free projection, so the
    flagged page table (which needs parsed bodies) is read once.
    """
    landed = (landed if landed is not None else pages_tbl).select("crawl_id", "page", "ontology")
    p = pages_tbl.where(F.col("page") >= 0)
    cand = F.struct
    stops = p.select("crawl_id", F.explode(F.array(
        F.when(F.col("bad_reason").isNotNull(),
               cand(F.col("page").alias("stop"), F.col("bad_reason").alias("reason"), F.lit(1).alias("rank"))),
        F.when(F.col("good") & F.col("last"),
               cand((F.col("page") + 1).alias("stop"), F.lit("last_page").alias("reason"), F.lit(0).alias("rank"))),
    )).alias("c")).where(F.col("c").isNotNull()).select("crawl_id", "c.stop", "c.reason", "c.rank")
    pages_in = landed.where(F.col("page") >= 0).select("crawl_id", "page")
    gaps = (pages_in.select("crawl_id", (F.col("page") + 1).alias("page"))
            .join(pages_in, ["crawl_id", "page"], "left_anti")
            .select("crawl_id", F.col("page").alias("stop"), F.lit("missing").alias("reason"), F.lit(1).alias("rank")))
    crawls = landed.groupBy("crawl_id").agg(
        F.min("ontology").alias("ontology"),
        F.min(F.when(F.col("page") >= 0, F.col("page"))).alias("first_page"))
    no_first = crawls.where(F.coalesce(F.col("first_page") != 0, F.lit(True))).select(
        "crawl_id", F.lit(0).alias("stop"), F.lit("missing").alias("reason"), F.lit(1).alias("rank"))
    cands = stops.unionByName(gaps).unionByName(no_first)
    ends = (cands.groupBy("crawl_id")
            .agg(F.min_by(F.struct("stop", "reason"), F.struct("stop", "rank")).alias("e"))
            .select("crawl_id", F.col("e.stop").alias("feed_pages"), F.col("e.reason").alias("end_reason")))
    return (crawls.join(ends, "crawl_id", "left")
            .select("crawl_id", "ontology",
                    F.coalesce("feed_pages", F.lit(0)).alias("feed_pages"),
                    F.when(F.col("end_reason") != "last_page", F.col("feed_pages")).alias("end_page"),
                    F.coalesce("end_reason", F.lit("missing")).alias("end_reason")))


def term_records(pages: DataFrame) -> DataFrame:
    """One row per JSON-object term record of each crawl's feed, in feed order.

    Columns: crawl_id, ontology, page, pos, term (variant), obo_id, iri, label,
    with the three strings raw and NULL when absent, null or not a string.
    """
    landed = page_stats(pages)
    ends = feed_ends(page_table(pages), landed).select("crawl_id", "ontology", "feed_pages")
    fed = (landed.select("crawl_id", "page").join(ends, "crawl_id")
           .where((F.col("page") >= 0) & (F.col("page") < F.col("feed_pages"))).select("crawl_id", "page", "ontology"))
    used = used_pages(pages).where(F.col("good")).select("crawl_id", "page", "terms")
    return records_of(used.join(fed.hint("merge"), ["crawl_id", "page"]))


def records_of(fed: DataFrame) -> DataFrame:
    """The term records of pages given by crawl_id, ontology, page and terms."""
    recs = fed.select("crawl_id", "ontology", "page", F.posexplode("terms").alias("pos", "term"))
    recs = recs.where(J.is_object(F.col("term")))
    return recs.select(
        "crawl_id", "ontology", "page", "pos", "term",
        J.string_at(F.col("term"), "$.obo_id").alias("obo_id"),
        J.string_at(F.col("term"), "$.iri").alias("iri"),
        J.string_at(F.col("term"), "$.label").alias("label"),
    )


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Per crawl: attempts, failures, retries, the feed's length and why it ended."""
    tbl = page_table(pages)
    ends = feed_ends(tbl, page_stats(pages))
    per_crawl = (tbl.join(ends.select("crawl_id", "feed_pages"), "crawl_id")
                 .groupBy("crawl_id")
                 .agg(F.sum("attempts").alias("attempts"),
                      F.sum("failed_attempts").alias("failed_attempts"),
                      F.count(F.lit(1)).alias("pages_landed"),
                      F.count_if((F.col("failed_attempts") > 0) & F.col("has_ok")).alias("retried_pages"),
                      F.sum(F.when((F.col("page") >= 0) & (F.col("page") < F.col("feed_pages")),
                                   F.col("n_records")).otherwise(0)).alias("records")))
    return (ends.join(per_crawl, "crawl_id")
            .select("crawl_id", "ontology",
                    F.col("attempts").cast("bigint").alias("attempts"),
                    F.col("failed_attempts").cast("bigint").alias("failed_attempts"),
                    F.col("pages_landed").cast("bigint").alias("pages_landed"),
                    F.col("retried_pages").cast("bigint").alias("retried_pages"),
                    F.col("feed_pages").cast("bigint").alias("feed_pages"),
                    F.col("records").cast("bigint").alias("records"),
                    F.col("end_page").cast("int").alias("end_page"),
                    "end_reason"))


def crawl_restarts(outcomes: DataFrame) -> DataFrame:
    """Stopped crawls with the next crawl of the same ontology that ended normally.

    Works on the crawl table (one row per crawl, far smaller than the records):
    a window per ontology finds the smallest greater normal crawl_id.
    """
    from pyspark.sql import Window
    w = (Window.partitionBy("ontology").orderBy(F.desc("crawl_id"))
         .rowsBetween(Window.unboundedPreceding, -1))
    normal = F.col("end_reason").isin(*NORMAL_ENDS)
    marked = outcomes.select("crawl_id", "ontology", "end_page", "end_reason", "records",
                             F.min(F.when(normal, F.col("crawl_id"))).over(w).alias("resumed_by"))
    return (marked.where(F.col("end_reason").isin(*STOPPED_ENDS))
            .select("crawl_id", "ontology", "end_page", "end_reason", "records", "resumed_by"))
