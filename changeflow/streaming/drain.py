"""Drain a stream to a Parquet table with ``availableNow``: read what is there, then stop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_available_now(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available in ``stream`` through ``handler(batch, batch_id)`` and stop.

    The checkpoint records consumed input, so a later run over the same
    checkpoint reads only what arrived since. A batch whose handler fails is
    not committed and is replayed by the next run.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def to_parquet(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Append every micro-batch of ``stream`` to a Parquet folder."""

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(table)

    run_available_now(stream, append, checkpoint)
