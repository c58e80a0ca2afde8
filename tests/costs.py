"""Collect Spark task metrics for a block of test code."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_METRICS = ("numCompleteTasks", "inputRecords", "resultSize", "shuffleWriteBytes")


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield metric totals for the stages started within the block, populated when it exits."""
    jvm_context = spark.sparkContext._jsc.sc()
    totals = Counter()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield totals
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            totals.update({metric: getattr(stage, metric)() for metric in _METRICS})
