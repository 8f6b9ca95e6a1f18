"""Write a stream to a store with exactly-once micro-batch commits."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from reelcare.plans.scratch import scratch_scope
from reelcare.sources import files
from reelcare.sources.store import Output, Store

BatchStep = Callable[[DataFrame], Mapping[str, Output]]
# A running stream retains superseded partitions for this many batches, since readers may still be using them.
READER_GRACE_BATCHES = 4


def run_stream(
    name: str,
    stream: DataFrame,
    store: Store,
    process_batch: BatchStep,
    every: str | None = None,
    mode: str = "append",
) -> None:
    """Apply ``process_batch`` to each micro-batch and commit its outputs to the store.

    The batch ID is committed together with the tables. If the query stops after that commit but before
    Spark checkpoints the batch, the replayed batch is detected by its ID and is not committed again.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id == store.mark(name):
            # Already committed, but a stateful stream must still evaluate the batch to save its state.
            batch.write.format("noop").mode("append").save()
            return
        if batch_id < (store.mark(name) or 0):
            raise RuntimeError(
                f"the tables in {store.root} are ahead of the checkpoint of stream {name!r}"
            )
        with scratch_scope(store.spark):
            store.commit(process_batch(batch), {name: batch_id})
        store.drop_own_leftovers(READER_GRACE_BATCHES)

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", files.join(store.root, "_streams", name))
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    store.drop_own_leftovers()
