"""Helpers for collecting Spark stage and shuffle metrics."""

import uuid
from contextlib import contextmanager


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with the Spark stages run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setJobGroup(job_group, job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages += map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids)


def sum_shuffle_records(stages):
    return sum(stage.shuffleWriteRecords() for stage in stages)


def sum_shuffle_bytes(stages):
    return sum(stage.shuffleWriteBytes() for stage in stages)
