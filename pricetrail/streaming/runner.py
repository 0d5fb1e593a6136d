"""Run streaming queries with a `foreachBatch` sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from pricetrail.session import overridden


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    output_dir: str,
    every: str | None = None,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Pass each micro-batch and its label to `write_batch`, checkpointing under `output_dir`.

    By default, process all available data and return; the next call resumes from the checkpoint.
    If `every` is set to a trigger interval, such as "5 minutes", run until stopped.
    """
    writer = (
        stream_df.writeStream.foreachBatch(
            lambda df, batch_id: write_batch(df, f"batch-{batch_id}")
        )
        .outputMode(output_mode)
        .option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    # This setting fixes the number of state store partitions when the query first starts.
    overrides = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with overridden(stream_df.sparkSession, overrides):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
