"""Streaming monitors: spike alerts, offline unit-day counts, rejection tallies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens import schemas
from gridlens.functions import parse_number, parse_whole, try_iso_date
from gridlens.operators.validate import NUMBER_SQL, WHOLE_SQL, utc_date
from gridlens.sources.pages import answered_records_sql
from gridlens.streaming.sinks import batch_folder_sink, emitted_rows, latest_state, run_available
from gridlens.streaming.source import answered_records


def _present(fields) -> F.Column:
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f).isNotNull()
    return cond


def spike_aggregates(pages: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Per national day with a spike record: first seen, largest %, spike records."""
    recs = answered_records(pages, "us").filter(_present(schemas.NATIONAL_FIELDS))
    pct = parse_number("percentOutage")
    spikes = recs.select(try_iso_date("period").alias("period"), "fetched_at", pct.alias("pct")) \
        .filter(F.col("pct") > F.lit(threshold))
    return (spikes.groupBy("period")
            .agg(F.min("fetched_at").alias("first_seen_at"), F.max("pct").alias("max_pct"),
                 F.count(F.lit(1)).alias("records")))


def offline_unit_days(pages: DataFrame) -> DataFrame:
    """Per plant: distinct offline (unit, day) pairs seen so far, and the latest such day.

    Offline records are de-duplicated on (plant, unit, day) in the state store, then
    counted per plant.
    """
    recs = answered_records(pages, "generator").filter(_present(schemas.UNIT_FIELDS))
    typed = recs.select("facility", parse_whole("generator").alias("generator"),
                        try_iso_date("period").alias("period"), parse_number("outage").alias("outage"))
    off = typed.filter(F.col("outage") > 0).dropDuplicates(["facility", "generator", "period"])
    return (off.groupBy("facility")
            .agg(F.count(F.lit(1)).alias("offline_unit_days"), F.max("period").alias("last_period")))


def rejection_counts(pages: DataFrame) -> DataFrame:
    """Per dataset and UTC fetch day: records received and records failing validation."""
    recs = answered_records(pages)
    failed = F.lit(False)
    for ds, grain in schemas.GRAINS.items():
        failed = F.when(F.col("dataset") == ds, ~_present(grain.fields)).otherwise(failed)
    return (recs.groupBy("dataset", utc_date("fetched_at").alias("fetch_date"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(failed).alias("rejected")))


def run_monitor(stream: DataFrame, out: str, checkpoint: str, key: list[str]) -> DataFrame:
    """Run a monitor over everything landed, then return its current state per key."""
    run_available(stream, batch_folder_sink(out, key), checkpoint, "update")
    return latest_state(stream.sparkSession, out, stream.schema, key)


def alert_sink(out: str, schema, key: list[str]):
    """A ``foreachBatch`` function keeping the running state and an alert log.

    ``<out>/state`` receives every updated row; ``<out>/alerts`` only rows whose key
    was never alerted before, so each key is alerted once, when first seen, also
    across restarts (a replayed batch is skipped by both sinks).
    """
    state, alerts = batch_folder_sink(f"{out}/state", key), batch_folder_sink(f"{out}/alerts")

    def write(batch: DataFrame, batch_id: int) -> None:
        state(batch, batch_id)
        seen = emitted_rows(batch.sparkSession, f"{out}/alerts", schema).select(*key)
        alerts(batch.join(seen, key, "left_anti"), batch_id)
    return write


def alert_log(spark: SparkSession, out: str, schema) -> DataFrame:
    """Every alert raised, with the micro-batch that raised it."""
    return emitted_rows(spark, f"{out}/alerts", schema)


def stream_spike_alerts(spark: SparkSession, pages: DataFrame, out: str, checkpoint: str,
                        threshold: float = 10.0) -> DataFrame:
    """Alert each national spike day once, when first seen; return the days' current state."""
    agg = spike_aggregates(pages, threshold)
    run_available(agg, alert_sink(out, agg.schema, ["period"]), checkpoint, "update")
    return latest_state(spark, f"{out}/state", agg.schema, ["period"])


def stream_offline_counts(spark: SparkSession, pages: DataFrame, out: str, checkpoint: str) -> DataFrame:
    return run_monitor(offline_unit_days(pages), out, checkpoint, ["facility"])


def stream_rejection_counts(spark: SparkSession, pages: DataFrame, out: str, checkpoint: str) -> DataFrame:
    return run_monitor(rejection_counts(pages), out, checkpoint, ["dataset", "fetch_date"])


# Equivalent SQL (DuckDB) for the final state of each monitor, over view ``outage_pages``.
STREAM_SPIKE_ALERTS_SQL = f"""
SELECT CAST(period AS DATE) AS period, min(fetched_at) AS first_seen_at, max(pct) AS max_pct, count(*) AS records
FROM (SELECT *, {NUMBER_SQL.format(x='percentOutage')} AS pct FROM ({answered_records_sql('us')})
      WHERE period IS NOT NULL AND capacity IS NOT NULL AND outage IS NOT NULL AND percentOutage IS NOT NULL)
WHERE pct > 10.0
GROUP BY 1
"""

STREAM_OFFLINE_COUNTS_SQL = f"""
SELECT facility, count(*) AS offline_unit_days, max(period) AS last_period FROM (
  SELECT DISTINCT facility, {WHOLE_SQL.format(x='generator')} AS generator, CAST(period AS DATE) AS period
  FROM ({answered_records_sql('generator')})
  WHERE period IS NOT NULL AND facility IS NOT NULL AND facilityName IS NOT NULL AND generator IS NOT NULL
    AND capacity IS NOT NULL AND outage IS NOT NULL AND percentOutage IS NOT NULL
    AND {NUMBER_SQL.format(x='outage')} > 0
) GROUP BY facility
"""

STREAM_REJECTION_COUNTS_SQL = f"""
SELECT dataset, CAST(fetched_at AS DATE) AS fetch_date, count(*) AS records,
       CAST(count(*) FILTER (WHERE CASE dataset
         WHEN 'generator' THEN period IS NULL OR facility IS NULL OR facilityName IS NULL OR generator IS NULL
                               OR capacity IS NULL OR outage IS NULL OR percentOutage IS NULL
         WHEN 'facility' THEN period IS NULL OR facility IS NULL OR facilityName IS NULL
                               OR capacity IS NULL OR outage IS NULL OR percentOutage IS NULL
         WHEN 'us' THEN period IS NULL OR capacity IS NULL OR outage IS NULL OR percentOutage IS NULL
         ELSE false END) AS BIGINT) AS rejected
FROM ({answered_records_sql()})
GROUP BY ALL
"""
