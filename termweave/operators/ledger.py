"""The run ledger: append-only events, reduced to the current state of each run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_COLUMNS = ["execution_id", "execution_mode", "status", "started_at", "completed_at",
               "terms_fetched", "terms_inserted", "terms_updated", "terms_skipped",
               "terms_invalid", "terms_unchanged", "error_message"]

RUN_STATUSES = ("running", "success", "failed")
RUN_MODES = ("full", "incremental", "test")


def event_order():
    """Latest event wins: by event_ts, ties broken by the greater event_id."""
    return F.struct("event_ts", "event_id")


def run_state(events: DataFrame) -> DataFrame:
    """One row per execution_id from its latest event.

    An aggregation (``max_by``) rather than a window, so duplicate deliveries and
    runs with many events combine map-side.
    """
    fields = [c for c in RUN_COLUMNS if c != "execution_id"]
    latest = F.max_by(F.struct(*fields), event_order())
    s = events.groupBy("execution_id").agg(latest.alias("e"))
    s = s.select("execution_id", *[F.col("e." + c).alias(c) for c in fields])
    running = F.col("status") == "running"
    nulled = {"completed_at", "terms_fetched", "terms_inserted", "terms_updated", "terms_skipped",
              "terms_invalid", "terms_unchanged", "error_message"}
    return s.select(*[
        F.when(~running | F.col("status").isNull(), F.col(c)).alias(c) if c in nulled else F.col(c)
        for c in RUN_COLUMNS])


def recent_runs(state: DataFrame, n: int = 5) -> DataFrame:
    """The n runs with the latest started_at (ties: greater execution_id first)."""
    top = state.orderBy(F.col("started_at").desc_nulls_last(), F.col("execution_id").desc()).limit(n)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("started_at").desc_nulls_last(), F.col("execution_id").desc())
    return top.select("execution_id", "started_at", "completed_at", "status", "execution_mode",
                      "terms_fetched", "terms_inserted", "terms_updated",
                      F.row_number().over(w).cast("int").alias("rank"))


def last_successful_run(state: DataFrame, mode: str) -> DataFrame:
    """The latest completed_at of successful runs of a mode; NULL when none."""
    return (state.where((F.col("status") == "success") & (F.col("execution_mode") == F.lit(mode)))
            .agg(F.max("completed_at").alias("last_completed_at")))


def run_mode_summary(state: DataFrame) -> DataFrame:
    """Per execution mode: runs by status, mean duration of closed runs, terms fetched."""
    secs = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("completed_at")) / 1e6
    return (state.groupBy("execution_mode")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(F.col("status") == "success").alias("succeeded"),
                 F.count_if(F.col("status") == "failed").alias("failed"),
                 F.count_if(F.col("status") == "running").alias("running"),
                 F.avg(F.when(F.col("completed_at").isNotNull(), secs)).alias("avg_seconds"),
                 F.coalesce(F.sum("terms_fetched"), F.lit(0)).cast("bigint").alias("terms_fetched")))


def stuck_runs(state: DataFrame, as_of, max_hours: float = 6.0) -> DataFrame:
    """Runs still 'running' that started more than max_hours before as_of."""
    as_of = F.lit(as_of).cast("timestamp_ntz") if not hasattr(as_of, "_jc") else as_of
    hours = F.timestamp_diff("MICROSECOND", F.col("started_at"), as_of) / 3.6e9
    return (state.where((F.col("status") == "running") & (hours > F.lit(float(max_hours))))
            .select("execution_id", "execution_mode", "started_at", hours.alias("hours_open")))


# Reference SQL of the ledger reports (DuckDB dialect, run_history as a view).
RUN_LEDGER_STATE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY execution_id ORDER BY event_ts DESC, event_id DESC) AS rn
  FROM run_history)
SELECT execution_id, execution_mode, status, started_at,
       CASE WHEN status = 'running' THEN NULL ELSE completed_at END AS completed_at,
       CASE WHEN status = 'running' THEN NULL ELSE terms_fetched END AS terms_fetched,
       CASE WHEN status = 'running' THEN NULL ELSE terms_inserted END AS terms_inserted,
       CASE WHEN status = 'running' THEN NULL ELSE terms_updated END AS terms_updated,
       CASE WHEN status = 'running' THEN NULL ELSE terms_skipped END AS terms_skipped,
       CASE WHEN status = 'running' THEN NULL ELSE terms_invalid END AS terms_invalid,
       CASE WHEN status = 'running' THEN NULL ELSE terms_unchanged END AS terms_unchanged,
       CASE WHEN status = 'running' THEN NULL ELSE error_message END AS error_message
FROM ranked WHERE rn = 1
"""

RECENT_RUNS_SQL = """
WITH state AS (""" + RUN_LEDGER_STATE_SQL + """)
SELECT execution_id, started_at, completed_at, status, execution_mode, terms_fetched, terms_inserted,
       terms_updated,
       CAST(row_number() OVER (ORDER BY started_at DESC, execution_id DESC) AS INTEGER) AS rank
FROM state ORDER BY started_at DESC, execution_id DESC LIMIT 5
"""

LAST_SUCCESSFUL_RUN_SQL = """
WITH state AS (""" + RUN_LEDGER_STATE_SQL + """)
SELECT max(completed_at) AS last_completed_at FROM state
WHERE status = 'success' AND execution_mode = 'full'
"""

RUN_MODE_SUMMARY_SQL = """
WITH state AS (""" + RUN_LEDGER_STATE_SQL + """)
SELECT execution_mode, count(*) AS runs,
       count(*) FILTER (WHERE status = 'success') AS succeeded,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'running') AS running,
       avg(date_diff('microsecond', started_at, completed_at) / 1e6)
         FILTER (WHERE completed_at IS NOT NULL) AS avg_seconds,
       CAST(coalesce(sum(terms_fetched), 0) AS BIGINT) AS terms_fetched
FROM state GROUP BY execution_mode
"""

STUCK_RUNS_SQL = """
WITH state AS (""" + RUN_LEDGER_STATE_SQL + """),
     latest_event AS (SELECT max(event_ts) AS as_of FROM run_history)
SELECT execution_id, execution_mode, started_at,
       date_diff('microsecond', started_at, as_of) / 3.6e9 AS hours_open
FROM state, latest_event
WHERE status = 'running' AND date_diff('microsecond', started_at, as_of) / 3.6e9 > 6
"""
