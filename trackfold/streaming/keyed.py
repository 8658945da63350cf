"""Run a keyed streaming aggregation that upserts its changed keys into a table.

The aggregation keeps per-key state in Spark's state store, so each
micro-batch emits only the keys whose value changed ("update" mode), with
their full current value.  ``foreachBatch`` writes just those rows as one
version of the table, numbered like the batch.  Together with the query
checkpoint this gives exactly-once results: a restart resumes from the last
committed batch, and a replayed batch replaces keys with the same values
instead of adding to them.
Checkpoint and table belong together: to start over, name new folders for both.

No watermark is set: a late row still updates its key, as the jobs require.
State therefore grows with the number of keys; deployments with unbounded
key spaces should use the RocksDB state store provider.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trackfold.sources.schemas import SCHEMAS
from trackfold.session import work_folder
from trackfold.sources.published import Published
from trackfold.sources.tables import is_directory

#: Part of the default folders of checkpoints and tables.  Raise it when a streamed aggregate changes, because
#: stored state only fits the aggregation that wrote it.
STATE_VERSION = 2


def stream_source(spark: SparkSession, path: str, name: str, files_per_batch: int = 64) -> DataFrame:
    """Stream a table's Parquet files with its declared schema, oldest files first.

    ``path`` is a landing directory, or a single Parquet file (then its folder
    is watched for that file name).
    """
    reader = (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
    )
    if path.endswith(".parquet") and not is_directory(spark, path):
        folder, base = os.path.split(path)
        return reader.option("pathGlobFilter", base).parquet(folder)
    return reader.parquet(path)


def run_keyed_upsert(aggregated: DataFrame, key: str, job: str, source: str,
                     checkpoint: str | None = None, target: str | None = None,
                     timeout_s: float | None = None) -> DataFrame:
    """Consume everything available, upserting changed keys, and return the table.

    Checkpoint and table default to stable folders under the session's shared
    folder, keyed by job and source, so a rerun resumes instead of starting over.
    """
    spark = aggregated.sparkSession
    root = work_folder(spark, job, source, str(STATE_VERSION))
    checkpoint = checkpoint or os.path.join(root, "checkpoint")
    target = target or os.path.join(root, "table")
    table = Published(spark, target)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        version = table.begin(batch_id)
        table.write_changes(version, "rows", key, batch)
        table.complete(version)

    query = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"{job} did not finish consuming {source}")
    if query.exception() is not None:
        raise query.exception()
    return table.read("rows", key)
