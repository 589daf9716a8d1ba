"""Helper for collecting Spark task metrics in tests."""

import uuid
from collections.abc import Callable


def collect_task_metrics(spark, action: Callable[[], object]) -> list:
    """Run `action` and return the metrics of every Spark task it launches."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty(60_000)
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    task_lists = (
        jvm_sc.statusStore().taskList(stage_id, 0, 10_000) for stage_id in stage_ids
    )
    return [
        tasks.apply(i).taskMetrics().get()
        for tasks in task_lists
        for i in range(tasks.size())
    ]
