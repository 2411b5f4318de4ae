"""Helpers for inspecting Spark physical plans, job counts and shuffle metrics."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan, before execution."""
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_rows(spark: SparkSession, job_group: str) -> int:
    """Return the number of shuffle records written by the completed jobs of a job group."""
    jvm_sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


@contextmanager
def cost_of(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield a metrics object whose ``jobs`` and ``shuffled_rows`` counts are set when the block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    metrics.shuffled_rows = shuffled_rows(spark, job_group)
    metrics.jobs = len(sc.statusTracker().getJobIdsForGroup(job_group))
