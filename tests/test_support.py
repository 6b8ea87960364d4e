import pytest

from tests.support import collect_stage_metrics

RETAINED_STAGES = 1000


def run_stages(spark, stage_count):
    single_row_rdd = spark.range(1, numPartitions=1)._jdf.javaRDD()
    for _ in range(stage_count // 2):
        single_row_rdd.repartition(1).count()


def test_collect_stage_metrics_tolerates_evicted_skipped_stage(spark):
    def shuffle_then_run_stages():
        spark.range(5_000, numPartitions=1).repartition(2).collect()
        run_stages(spark, RETAINED_STAGES // 5)

    run_stages(spark, RETAINED_STAGES)
    shuffle_records = sum(
        stage.shuffleWriteRecords()
        for stage in collect_stage_metrics(spark, shuffle_then_run_stages)
    )
    assert shuffle_records == 5_000 + RETAINED_STAGES // 10


def test_collect_stage_metrics_fails_when_executed_stage_is_evicted(spark):
    with pytest.raises(AssertionError, match="stages that ran"):
        collect_stage_metrics(spark, lambda: run_stages(spark, RETAINED_STAGES + 200))
