"""Reports on the whole network: events that several sites saw, chance coincidences, the common intensity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.operators import network
from ratewatch.plans.detection import Detection
from ratewatch.plans.reports import hourly_rates
from ratewatch.work import WorkTables


def placed_triggers(d: Detection) -> DataFrame:
    """Kept anomalies at the time of their centre event (``us``), if that is known."""
    kept = d.kept.where(F.col("centre_ts").isNotNull())
    return kept.select("site_id", "direction", F.unix_micros("centre_ts").alias("us"))


def network_events(spark: SparkSession, data_dir: str, dt_s: float = 60.0) -> DataFrame:
    """Disturbances that several sites saw: anomalies of two sites or more, each at most ``dt_s`` after the last."""
    work = WorkTables(spark, "network_events")
    return work.finish(network.network_events(placed_triggers(Detection(spark, data_dir)), dt_s, work))


def coincidence_significance(spark: SparkSession, data_dir: str, dt_s: float = 60.0, shift_s: float = 600.0,
                             shifts: int = 50) -> DataFrame:
    """Real coincidences of two sites beside the number expected by chance.

    Chance is measured: one site's times are moved by up to ``shifts`` steps of
    ``shift_s`` seconds either way, which leaves no real coincidence in place.
    """
    work = WorkTables(spark, "coincidences")
    triggers = work.write(placed_triggers(Detection(spark, data_dir)), "triggers")
    return work.finish(network.coincidence_significance(triggers, dt_s, shift_s, shifts, work))


def network_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The network's rate over time, relative to its usual level, whatever detectors were running."""
    work = WorkTables(spark, "network_intensity")
    return work.finish(network.network_intensity(hourly_rates(Detection(spark, data_dir)), work))
