"""Read a directory as a stream and process its micro-batches exactly once.

Each job stores its checkpoint and results under one output path, and they must be kept together.
No job uses a watermark, because feed lines and requests must be processed however late they arrive.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from venuelens.sources.schemas import SCHEMAS
from venuelens.sources.scratch import scratch_scope


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from a directory, using the declared schema of the named table."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, version)`` for each micro-batch, with versions starting at 1.

    The query triggers every ``interval``, or, if unset, processes all available data and stops.
    On restart, Spark replays the last batch with the same ID. A job that reads its tables at
    ``version - 1`` and writes them at ``version`` therefore applies each batch exactly once.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id + 1)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_in_scratch_scope)
        .option("checkpointLocation", f"{output_path}/checkpoint")
        .trigger(**trigger)
        .start()
    )
