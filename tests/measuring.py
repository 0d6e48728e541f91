"""Helpers for collecting stage metrics from the Spark jobs triggered by an action."""

from typing import NamedTuple


class StageMetrics(NamedTuple):
    shuffled_rows: int
    written_rows: int
    memory_bytes: int
    read_bytes: int


def _list_stages(spark):
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    gateway = spark.sparkContext._gateway
    stages = sc.statusStore().stageList(
        None, False, False, gateway.new_array(gateway.jvm.double, 0), None
    )
    return (stages.apply(i) for i in range(stages.size()))


def measure_action(spark, action):
    """Run the action and sum the metrics of its stages, which Spark lists newest first."""
    last_stage_id = next((stage.stageId() for stage in _list_stages(spark)), -1)
    action()
    shuffled_rows = written_rows = memory_bytes = read_bytes = 0
    for stage in _list_stages(spark):
        if stage.stageId() <= last_stage_id:
            break
        shuffled_rows += stage.shuffleWriteRecords()
        written_rows += stage.outputRecords()
        memory_bytes += stage.peakExecutionMemory()
        read_bytes += stage.inputBytes()
    return StageMetrics(shuffled_rows, written_rows, memory_bytes, read_bytes)
