"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from farelake.session import is_local
from farelake.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="farelake-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return a job's output directory: `chosen` if given, otherwise a unique path in the shared directory."""
    return chosen or files.join(shared_folder(spark), f"farelake-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to avoid recomputation and truncate the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def carry_over(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet. Use instead of `materialize` for state passed between loop iterations.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop, the estimate
    soon grows to millions of digits and query planning stalls. Reading back from Parquet resets it to the actual size.
    """
    path = output_folder(rows.sparkSession, None)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metric(
    rows: DataFrame,
    metric: Column,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, Any]:
    """Materialize `rows` and compute the aggregate `metric` in the same pass."""
    observation = Observation()
    materialized_df = materialize_fn(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]
