"""Readings compared with the usual level of their own host."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.api.indexers import BaseIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import YEAR_1_MS, YEAR_9999_MS
from eventide.plans.sqlparts import METRICS
from eventide.sources.tables import read_table
from eventide.sources.topics import decode_metrics

DAY_MS = 86_400_000


class _DayBefore(BaseIndexer):
    """For each of the sorted times ``index_array``, the readings of the 24 hours before it."""

    def get_window_bounds(self, num_values=0, min_periods=None, center=None, closed=None, step=None):
        times = self.index_array
        return (np.searchsorted(times, times - DAY_MS, "left").astype("int64"),
                np.searchsorted(times, times, "left").astype("int64"))


def unusual_readings(readings: DataFrame, tolerance: float) -> DataFrame:
    """Readings more than ``tolerance`` away from the median of their series in the 24 hours before.

    A series is one ``name`` of one ``host_ip``.  It is cut into UTC days, and
    each day also gets the readings of the day before, so a task holds two days
    of one series however long or busy the feed is.  Of an even number of
    readings, the lower of the two middle ones is the median; a reading without
    any before it is not judged.
    """
    columns = "partition int, offset long, host_ip string, name string, event_ms long, used_percent double"
    day = F.floor(F.col("event_ms") / DAY_MS)
    dated = readings.select("partition", "offset", "host_ip", "name", "event_ms", "used_percent",
                            F.explode(F.array(day, day + 1)).alias("day"))

    def judge(series: pa.Table) -> pa.Table:
        series = series.sort_by("event_ms")
        times, day = series["event_ms"].to_numpy(), series["day"][0].as_py()
        # Ranks instead of values keep the median exact.
        values, ranks = np.unique(series["used_percent"].to_numpy(), return_inverse=True)
        window = _DayBefore(index_array=times)
        medians = pd.Series(ranks.astype("float64")).rolling(window, min_periods=1).quantile(
            0.5, interpolation="lower").to_numpy()
        starts, ends = window.get_window_bounds()
        usual = values[np.where(ends > starts, medians, 0).astype("int64")]
        off = np.abs(series["used_percent"].to_numpy() - usual) > tolerance
        result = series.drop_columns(["day"]).append_column("usual", pa.array(usual)).append_column(
            "baseline_readings", pa.array(ends - starts))
        return result.filter(pa.array(off & (ends > starts) & (times // DAY_MS == day)))

    return dated.groupBy("host_ip", "name", "day").applyInArrow(
        judge, f"{columns}, usual double, baseline_readings long")


def metric_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of ``used_percent`` more than 30 points away from their host's usual level."""
    decoded = decode_metrics(read_table(spark, data_dir, "metric_messages"))
    return unusual_readings(decoded.where("valid and host_ip is not null and used_percent is not null").where(
        F.col("event_ms").between(YEAR_1_MS, YEAR_9999_MS)), 30)


METRIC_BASELINE_ALERTS_SQL = f"""
WITH {METRICS},
b AS (SELECT *, quantile_disc(used_percent, 0.5) OVER w AS usual, count(*) OVER w AS baseline_readings FROM metrics
      WHERE valid AND host_ip IS NOT NULL AND used_percent IS NOT NULL
        AND event_ms BETWEEN {YEAR_1_MS} AND {YEAR_9999_MS}
      WINDOW w AS (PARTITION BY host_ip, name ORDER BY event_ms RANGE BETWEEN {DAY_MS} PRECEDING AND 1 PRECEDING))
SELECT partition, "offset", host_ip, name, event_ms, used_percent, usual, baseline_readings
FROM b WHERE abs(used_percent - usual) > 30
"""
