"""Capture Spark stage metrics for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    tasks: int
    rows_read: int
    rows_shuffled: int


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for each stage run, including streaming stages."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []

    def run_marker_stage() -> int:
        spark.sparkContext.parallelize([0], 1)._jrdd.count()
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().jobsList(None).head().stageIds().head()

    first_stage_id = run_marker_stage() + 1
    yield stages
    for stage_id in range(first_stage_id, run_marker_stage()):
        stage_info = spark.sparkContext.statusTracker().getStageInfo(stage_id)
        if stage_info and stage_info.numCompletedTasks:
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            stages.append(
                StageMetrics(
                    stage.numCompleteTasks(),
                    stage.inputRecords(),
                    stage.shuffleWriteRecords(),
                )
            )
