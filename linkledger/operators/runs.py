"""Sessionize each participant's views into runs, starting a new run when the inactivity gap is exceeded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkledger.functions.times import seconds_between, time_bucket
from linkledger.operators.visitors import PERSON


def get_time_slot(timestamp_col: str, gap_seconds: int) -> Column:
    """Return a view's time bucket as ``slot``. Slots are ``gap_seconds`` long, so all views in a slot share a run."""
    return time_bucket(F.col(timestamp_col), gap_seconds).alias("slot")


def sessionize_slots(slots: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``run``, a 1-based session number per participant, to slots or longer intervals with ``started`` and ``ended``.

    Using slots bounds the rows that the window sorts per participant by elapsed time rather than traffic volume.
    """
    window = Window.partitionBy(*PERSON).orderBy("started")
    previous_end = F.max("ended").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_seconds = seconds_between(previous_end, F.col("started"))
    with_start_flag = slots.withColumn(
        "run", F.when(idle_seconds <= gap_seconds, 0).otherwise(1)
    )
    return with_start_flag.withColumn("run", F.sum("run").over(window))
