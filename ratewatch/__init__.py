"""ratewatch: event-rate analytics for networks of particle-detector sites on Spark.

Raw detector lines from many sites and sessions become typed, numbered events;
from those the library derives dead-time-corrected sliding rates, exact block
median baselines, high/low rate anomalies with a cooldown, snapshots of the
events around each anomaly, and archive tables. The same rules run in batch
and in Structured Streaming.
"""

from ratewatch.params import Params, DEFAULTS

__all__ = ["Params", "DEFAULTS"]
