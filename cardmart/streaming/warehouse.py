"""Load the warehouse incrementally as feed files arrive."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cardmart.inputs import Inputs
from cardmart.plans.loads import incremental_load
from cardmart.sources.warehouse import Warehouse


def load_warehouse_stream(
    stream: Inputs, warehouse: Warehouse, name: str = "deliveries"
) -> DataStreamWriter:
    """Run each micro-batch as an incremental load, with its own quarantine rows and data quality counters.

    The load id combines the stream's ``name`` and the batch id, so a retried batch is either completed
    or skipped as already loaded. The checkpoint is stored in the warehouse, alongside those load ids.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        incremental_load(
            replace(stream, feed=batch_df), warehouse, f"{name}-{batch_id}"
        )

    checkpoint_path = f"{warehouse.location}/checkpoints/{name}"
    return stream.feed.writeStream.foreachBatch(load_batch).option(
        "checkpointLocation", checkpoint_path
    )
