"""Helpers for reading source tables as file streams and running streaming queries."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dialbook.files import Location
from dialbook.operators.staging import materialized
from dialbook.sources.schemas import SCHEMAS, SourceError, check_schema
from dialbook.sources.tables import Tables, conform_to_schema, open_tables, table_path


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    Without an ``interval``, the query processes all available files and exits, which suits scheduled
    jobs. With one, such as '1 minute', it runs until stopped. Micro-batches are capped at
    ``files_per_batch`` if set, otherwise at about ``bytes_per_batch``, to limit reprocessing after a failure.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    bytes_per_batch: int = 32 << 30


AVAILABLE_NOW = TriggerConfig()


def open_streams(
    spark: SparkSession, source_dir: str, pace: TriggerConfig, *streaming_tables: str
) -> Tables:
    """Open the source tables, reading ``streaming_tables`` as streams and the rest as static DataFrames."""
    return open_tables(spark, source_dir).replacing(
        {name: _read_stream(spark, source_dir, name, pace) for name in streaming_tables}
    )


def run_stream(
    stream: DataFrame,
    state_dir: Location,
    pace: TriggerConfig,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each micro-batch and its id. The last batch may be replayed on restart.

    Each batch is materialized first, so the source is read only once even if the callback runs several actions.
    """
    checkpoint = state_dir / "checkpoint"
    start_marker = state_dir / "_started"
    if start_marker.exists() and not checkpoint.exists():
        # Batch ids would restart at 0, and the tables would skip those batches as already merged.
        raise FileNotFoundError(
            f"{checkpoint.path} is gone; start over with a new target"
        )
    trigger_options = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as staged_df:
            process_batch(staged_df, batch_id)

    query = (
        stream.writeStream.foreachBatch(materialize_and_process)
        .trigger(**trigger_options)
        .start(checkpointLocation=checkpoint.path)
    )
    try:
        if not start_marker.exists():
            start_marker.create_text(query.id)
        query.awaitTermination()
    finally:
        query.stop()


def _read_stream(
    spark: SparkSession, source_dir: str, name: str, pace: TriggerConfig
) -> DataFrame:
    location = Location(spark, table_path(source_dir, name))
    if not location.exists():
        raise SourceError(f"the source has no table {name}")
    schema = SCHEMAS[name]
    if spark.read.schema(schema).parquet(location.path).inputFiles():
        schema = spark.read.parquet(location.path).schema
        check_schema(name, schema)
    # The file source requires a directory or a glob, so convert a single-file path to a glob.
    path = (
        re.sub(r"[^/]+$", r"{\g<0>}", location.path)
        if location.is_file()
        else location.path
    )
    file_limit = (
        {"maxFilesPerTrigger": pace.files_per_batch} if pace.files_per_batch else {}
    )
    stream = spark.readStream.load(
        path,
        "parquet",
        schema,
        **file_limit or {"maxBytesPerTrigger": pace.bytes_per_batch},
    )
    return conform_to_schema(stream, name)
