"""Reports over flat hardware readings: component health, status changes, rack power,
lost reports and sensor outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.timecols import MICROS_PER_HOUR, utc_hour
from telemetra.operators.running import prefix_max_before
from telemetra.session import work_root
from telemetra.schemas import POSITION

# Metric ids that carry a component's status text.
HEALTH_METRICS = ["HealthState", "HealthStatus", "PrimaryStatus", "RedundancyStatus"]
STATE_METRICS = HEALTH_METRICS + ["CurrentState"]

_READING_ORDER = ["Timestamp", "ingest_ts", "partition", "offset", "pos"]


def component_health_latest(readings: DataFrame) -> DataFrame:


    """Latest status text per server, component and status metric, with its time and rack."""
    r = readings.where(F.col("MetricId").isin(HEALTH_METRICS) & F.col("NonNumericValue").isNotNull()
                       & F.col("Timestamp").isNotNull())
    last = (r.groupBy("RemoteAddr", "ContextID", "MetricId")
            .agg(F.max_by(F.struct("NonNumericValue", "Timestamp", "RackLabel"),
                          F.struct(*_READING_ORDER)).alias("_l")))
    return last.select(F.col("RemoteAddr").alias("remote_addr"), F.col("ContextID").alias("context_id"),
                       F.col("MetricId").alias("metric_id"), F.col("_l.NonNumericValue").alias("status"),
                       F.timestamp_millis(F.col("_l.Timestamp")).alias("time"),
                       F.col("_l.RackLabel").alias("rack_label"))


def component_state_changes(readings: DataFrame, block_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Readings whose status text differs from the previous reading of the same component.

    The previous reading is the one with the greatest (Timestamp, ingest_ts, partition, offset,
    pos) below the current one, found as a blocked prefix maximum rather than one window per
    component.
    """
    r = (readings.where(F.col("MetricId").isin(STATE_METRICS) & F.col("NonNumericValue").isNotNull()
                        & F.col("Timestamp").isNotNull())
         .withColumn("_o", F.struct(*_READING_ORDER)))
    block = F.floor(F.col("Timestamp") * F.lit(1000) / F.lit(block_micros))
    r = prefix_max_before(r, ["RemoteAddr", "ContextID", "MetricId"], block, "_o",
                          F.struct(F.col("_o"), F.col("NonNumericValue").alias("status")), "_prev",
                          materialize=True)
    r = r.withColumn("previous", F.col("_prev.status"))
    return (r.where(F.col("previous").isNotNull() & (F.col("previous") != F.col("NonNumericValue")))
            .select(*POSITION, "pos", F.col("RemoteAddr").alias("remote_addr"),
                    F.col("ContextID").alias("context_id"), F.col("MetricId").alias("metric_id"),
                    F.timestamp_millis("Timestamp").alias("time"), "previous",
                    F.col("NonNumericValue").alias("status")))


def _distinct_numeric(readings: DataFrame, metric: str) -> DataFrame:
    r = readings.where((F.col("MetricId") == metric) & F.col("MetricValue").isNotNull()
                       & F.col("Timestamp").isNotNull())
    return (r.groupBy("RemoteAddr", "ContextID", "Timestamp", "MetricValue")
            .agg(F.first("RackLabel").alias("RackLabel")))


def rack_power_hourly(readings: DataFrame) -> DataFrame:


    """Servers, readings, mean and peak watts of power-supply output per rack and UTC hour, each distinct reading counted once."""
    d = _distinct_numeric(readings, "TotalOutputPower")
    return (d.groupBy(F.col("RackLabel").alias("rack_label"),
                      utc_hour(F.timestamp_millis("Timestamp")).alias("hour"))
            .agg(F.count_distinct("RemoteAddr").alias("servers"),
                 F.count(F.lit(1)).alias("readings"),
                 F.avg("MetricValue").alias("mean_watts"),
                 F.max("MetricValue").alias("max_watts")))


def rack_power_headroom(readings: DataFrame) -> DataFrame:
    """Rated capacity of each rack's power supplies against their highest output.

    A supply is a server's component with a capacity or output reading; its latest capacity counts.  Supplies
    without a capacity are counted as unrated and left out of the sums, which are null when none is rated.
    """
    used = readings.where(F.col("MetricId").isin("EffectiveCapacity", "TotalOutputPower") & F.col("MetricValue").isNotNull()
                          & F.col("Timestamp").isNotNull() & F.col("RemoteAddr").isNotNull() & F.col("ContextID").isNotNull())
    rating = F.when(F.col("MetricId") == "EffectiveCapacity", F.struct(*_READING_ORDER, "MetricValue"))
    output = F.when(F.col("MetricId") == "TotalOutputPower", F.col("MetricValue"))
    supplies = (used.groupBy("RemoteAddr", "ContextID")
                .agg(F.max("RackLabel").alias("rack_label"), F.max(rating)["MetricValue"].alias("capacity"),
                     F.coalesce(F.max(output), F.lit(0.0)).alias("peak")))
    racks = (supplies.groupBy("rack_label")
             .agg(F.count_distinct("RemoteAddr").alias("servers"), F.count("capacity").alias("rated"),
                  F.count_if(F.col("capacity").isNull()).alias("unrated"), F.sum("capacity").alias("capacity_watts"),
                  F.sum(F.when(F.col("capacity").isNotNull(), F.col("peak"))).alias("peak_watts")))
    return racks.withColumn("headroom_watts", F.col("capacity_watts") - F.col("peak_watts"))


def reading_outliers(readings: DataFrame, min_readings: int = 10, sigmas: float = 3.0) -> DataFrame:


    """Sensor readings more than ``sigmas`` population standard deviations from their component's mean (components with at least ``min_readings`` distinct readings)."""
    # The distinct readings feed both the per-component statistics and the comparison; they are
    # written once to the checkpoint folder instead of re-parsing the reports for the second use.
    work_root(readings.sparkSession)
    d = _distinct_numeric(readings, "CurrentReading").checkpoint(eager=True)
    key = ["RemoteAddr", "ContextID"]
    stats = (d.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.avg("MetricValue").alias("mean"),
                                 F.stddev_pop("MetricValue").alias("sd"))
             .where((F.col("_n") >= min_readings) & (F.col("sd") > 0)))
    a, s = d.alias("a"), stats.alias("s")
    cond = [F.col("a.RemoteAddr").eqNullSafe(F.col("s.RemoteAddr")),
            F.col("a.ContextID").eqNullSafe(F.col("s.ContextID"))]
    j = a.join(s, cond).select("a.RemoteAddr", "a.ContextID", "a.Timestamp", "a.MetricValue", "s.mean", "s.sd")
    return (j.where(F.abs(F.col("MetricValue") - F.col("mean")) > sigmas * F.col("sd"))
            .select(F.col("RemoteAddr").alias("remote_addr"), F.col("ContextID").alias("context_id"),
                    F.timestamp_millis("Timestamp").alias("time"), F.col("MetricValue").alias("value"),
                    "mean", "sd", ((F.col("MetricValue") - F.col("mean")) / F.col("sd")).alias("z")))


def report_sequence_gaps(reports: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Gaps in each server's report sequence numbers per report id; retries are not gaps.

    The next number after each distinct sequence number is the smallest larger one, found as a
    blocked prefix maximum over negated numbers, so no server's reports form one window partition.
    """
    seqs = (reports.where(F.col("RemoteAddr").isNotNull() & F.col("Id").isNotNull()
                          & F.col("ReportSequence").isNotNull())
            .select(F.col("RemoteAddr").alias("remote_addr"), F.col("Id").alias("report_id"),
                    F.col("ReportSequence").alias("seq"))
            .distinct()
            .withColumn("_neg", -F.col("seq")))
    nxt = prefix_max_before(seqs, ["remote_addr", "report_id"], F.floor(F.col("_neg") / F.lit(block)),
                            "_neg", F.col("_neg"), "_next_neg", materialize=True)
    nxt = nxt.withColumn("next_seq", -F.col("_next_neg"))
    return (nxt.where(F.col("next_seq") - F.col("seq") > 1)
            .select("remote_addr", "report_id", F.col("seq").alias("after_seq"), "next_seq",
                    (F.col("next_seq") - F.col("seq") - 1).alias("missing")))
