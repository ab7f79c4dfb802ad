"""Current state of each run, maintained from ledger events as they arrive."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave import schemas
from termweave.operators.ledger import RUN_COLUMNS, run_state
from termweave.sources.tables import stream_table
from termweave.streaming import state


def run_status_stream(spark: SparkSession, source: str, out_root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Fold ledger events into one row per run and return the final table.

    The streaming aggregation keeps exactly one state row per execution_id (the
    latest event by event_ts, then event_id), so events may arrive in any order
    and twice.  Each micro-batch upserts its changed runs into a versioned
    table; the checkpoint lets a stopped stream resume where it left off.
    """
    events = (stream_table(spark, source, schemas.RUN_EVENTS, max_files_per_trigger))
    fields = [c for c in schemas.RUN_EVENTS.fieldNames() if c not in ("execution_id",)]
    latest = events.groupBy("execution_id").agg(
        F.max_by(F.struct(*fields), F.struct("event_ts", "event_id")).alias("e"))
    flat = latest.select("execution_id", *[F.col("e." + c).alias(c) for c in fields])
    result = os.path.join(out_root, "runs")

    def merge(batch: DataFrame, batch_id: int) -> None:
        state.upsert(spark, result, batch_id, batch, ["execution_id"])

    q = (flat.writeStream.outputMode("update")
         .option("checkpointLocation", os.path.join(out_root, "checkpoint"))
         .foreachBatch(merge).trigger(availableNow=True).start())
    q.awaitTermination()
    final = state.read_latest(spark, result, flat.schema)
    return run_state(final).select(*RUN_COLUMNS)
