"""Materialization of intermediate DataFrames in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from dialbook.files import Location, RunFolder

_run_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, label: str) -> RunFolder:
    """Create a scratch folder accessible to all executors. It is deleted when the application exits."""
    sc = spark.sparkContext
    if sc not in _run_folders:
        run_folder = RunFolder(Location(spark, _get_shared_folder(spark)), "dialbook")
        run_folder.discard_at_exit()
        _run_folders[sc] = run_folder.path
    return RunFolder(Location(spark, _run_folders[sc]), label)


def resolve_output_location(spark: SparkSession, target: str | None) -> Location:
    """Return the output location for ``target``, or a scratch folder for a trial run if it is None."""
    return (
        create_scratch_folder(spark, "trial")
        if target is None
        else Location(spark, target)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and return a DataFrame that reads them back.

    This truncates the lineage and tolerates executor loss. Unlike an RDD checkpoint, Parquet supports
    column pruning downstream and gives Spark the actual size for broadcast decisions.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, "stage"))


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    return materialize_with_metric(rows, count("*"))


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute the aggregate ``metric`` in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, metric.alias("value"))),
        observation.get["value"],
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the files on context exit, so streaming micro-batches don't accumulate."""
    folder = create_scratch_folder(rows.sparkSession, "stage")
    try:
        yield _write_and_reload(rows, folder)
    finally:
        folder.discard()


def _write_and_reload(rows: DataFrame, folder: Location) -> DataFrame:
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dialbook-"))
    return sc.getCheckpointDir()
