"""Tables read as streams."""

from termweave.sources.tables import stream_table


def test_many_small_files_are_one_batch(spark, tmp_path):
    spark.range(50).repartition(5).write.parquet(str(tmp_path / "rows"))
    batches = []
    (stream_table(spark, str(tmp_path / "rows"), "id bigint").writeStream
     .foreachBatch(lambda batch, number: batches.append(batch.count()))
     .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination())
    assert batches == [50]
