"""Building blocks for the streaming jobs.

* ``file_stream`` reads a folder (or file) of Parquet as a stream; new files
  become new micro-batches.
* ``run_available`` processes everything present and stops, resuming from
  the checkpoint on the next call, so a job can run as a scheduled
  incremental batch or be restarted after a stop without loss or repeats.
* ``changelog_sink`` writes each micro-batch of an update-mode aggregation to
  its own folder ``batch=<id>``, replacing that folder if a batch is
  replayed after a failure; ``latest_rows`` reads the newest row per key,
  the table's current state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from revgraph.session import matching_paths, path_exists


def file_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the Parquet files at ``path`` (schema taken from them).

    ``path`` is a folder or a glob pattern; files that appear later are
    picked up by later micro-batches.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all available input from ``checkpoint``'s saved progress, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def changelog_sink(stream: DataFrame, out: str, output_mode: str = "update") -> DataStreamWriter:
    """A writer that stores every micro-batch under ``out/batch=<id>`` (replaced on replay)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)


def _read_batches(spark: SparkSession, out: str) -> DataFrame | None:
    # Only a missing folder means that no micro-batch has been written yet.
    return spark.read.parquet(out) if path_exists(spark, out) else None


def latest_rows(spark: SparkSession, out: str, keys: list[str], schema: str) -> DataFrame:
    """The newest row per key over all batches written by ``changelog_sink``."""
    rows = _read_batches(spark, out)
    if rows is None:
        return spark.createDataFrame([], schema)
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    order = F.col("batch").cast("long").alias("batch_no")
    newest = rows.groupBy(*keys).agg(F.max(F.struct(order, *values)).alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def all_rows(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """Every row written by ``changelog_sink`` (an append-only table), without the batch id."""
    rows = _read_batches(spark, out)
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.drop("batch")


def newest_version(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table in ``path/v=<n>`` with the largest ``n`` that was written to its end."""
    finished = matching_paths(spark, f"{path}/v=*/_SUCCESS")
    versions = [int(place.split("/")[-2].removeprefix("v=")) for place in finished]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/v={max(versions)}")
