"""Shared sources and sinks for the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from larder.sources.filesystem import Folder
from larder.sources.journal import Journal
from larder.sources.tables import Table
from larder.sources.upsert import UpsertTable

CHECKPOINT = "_checkpoint"


def read_stream(
    spark: SparkSession, path: str, table: Table, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, such as a landing zone feed."""
    reader = spark.readStream.schema(table.schema).option("pathGlobFilter", "*.parquet")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


def stream_writer(
    df: DataFrame, output_dir: str, interval: str | None
) -> DataStreamWriter:
    """Return a stream writer that checkpoints inside ``output_dir``, so the checkpoint moves with the output."""
    writer = df.writeStream.option("checkpointLocation", f"{output_dir}/{CHECKPOINT}")
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_upserts(
    updates: DataFrame, target: UpsertTable, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Upsert each micro-batch into the target table exactly once.

    The table holds the job's state. Unlike a state store, it needs no watermark to limit its cost, so late
    rows are never dropped. A committed batch that Spark replays after a restart is detected by ID and skipped.
    """
    journal = Journal(updates.sparkSession, output_dir)
    mismatch_message = (
        f"The tables in {output_dir} and the stream's checkpoint do not belong together"
    )
    if journal.last_run and not Folder(updates.sparkSession, output_dir).exists(
        CHECKPOINT
    ):
        raise RuntimeError(mismatch_message)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_no = batch_id + 1
        if run_no == journal.last_run:
            return
        if run_no != journal.last_run + 1:
            raise RuntimeError(mismatch_message)
        batch_df.persist()
        try:
            target.stage(journal, batch_df)
        finally:
            batch_df.unpersist()
        journal.commit()

    return (
        stream_writer(updates, output_dir, interval).foreachBatch(upsert_batch).start()
    )
