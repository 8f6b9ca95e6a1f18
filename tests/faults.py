"""Fault injection helpers that simulate executor loss in a local Spark session."""

from contextlib import contextmanager
from threading import Event, Thread


def lose_executor_state(spark):
    """Drop all shuffle output and cached blocks, as if every executor had been replaced."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs().keySet():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def losing_executors(spark):
    stop_event = Event()

    def inject_faults():
        delay_seconds = 0.2
        while not stop_event.wait(delay_seconds):
            lose_executor_state(spark)
            delay_seconds *= 1.5

    fault_thread = Thread(target=inject_faults)
    fault_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_thread.join()
