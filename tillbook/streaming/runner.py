"""Write a stream to stored tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.session import create_literal_df
from tillbook.sources import files
from tillbook.sources.scratch import temporary_copies
from tillbook.sources.store import TableStore


def run_available(
    stream: DataFrame,
    job_dir: str,
    apply_batch: Callable[[TableStore, DataFrame], None],
    output_mode: str = "append",
) -> TableStore:
    """Apply all data that arrived since the last run to the tables in `job_dir`, then stop.

    Spark may replay the last micro-batch after a crash. The batch ID is committed together with
    the tables, so a replayed batch is detected and skipped.
    """
    spark = stream.sparkSession
    checkpoint = f"{job_dir}/_checkpoint"
    if "batch_id" in TableStore(spark, job_dir).notes and not files.exists(
        spark, checkpoint
    ):
        raise FileNotFoundError(
            f"{checkpoint} is gone, so seen files cannot be told from new ones"
        )

    @temporary_copies()
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(spark, job_dir)
        if batch_id == store.notes.get("batch_id"):
            # A stateful stream saves its state only when the batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        apply_batch(store, batch)
        store.commit(batch_id=batch_id)

    (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
        .start()
        .awaitTermination()
    )
    store = TableStore(spark, job_dir)
    if not store.version:
        # No files have arrived yet. Apply an empty batch so that the tables exist for readers.
        apply_batch(
            store, create_literal_df(spark, [], stream.schema.toNullable().toDDL())
        )
        store.commit()
    return store
