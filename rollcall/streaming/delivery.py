"""Start a streaming query that publishes one release per micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollcall.sinks.releases import DraftRelease, get_latest_release, new_release
from rollcall.storage import temporary_steps


def publish_batches(
    stream_df: DataFrame,
    output: str,
    process_batch: Callable[[DraftRelease, DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Publish each micro-batch's new or updated rows to ``output`` using ``process_batch``.

    The batch ID is committed with the data, making writes idempotent. If the job stops between
    publishing and checkpointing, the batch that Spark replays is detected and skipped.

    With an ``interval`` such as ``"1 minute"``, the query keeps running. Otherwise it processes
    the available data and stops, which suits a scheduled job.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        last_batch_id = get_latest_release(spark, output).marks.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise ValueError(
                f"the checkpoint in {output} is older than what is published there"
            )
        if batch_id == last_batch_id:
            # Spark only commits a batch's state if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_steps(), new_release(spark, output, carry_over=True) as release:
            process_batch(release, batch_df)
            release.marks["batch_id"] = batch_id

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.option("checkpointLocation", f"{output}/checkpoint")
    return (
        writer.trigger(**trigger)
        .outputMode("update")
        .foreachBatch(publish_batch)
        .start()
    )
