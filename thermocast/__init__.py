"""thermocast: indoor-temperature analytics on Spark.

Prepares per-part-of-day features from timestamped sensor readings, trains
and tunes gradient-boosted trees that predict indoor temperature from the
weekday, the part of the day and the outdoor temperature, and scores whole
tables or streams of requests with the saved model.
"""

from thermocast.settings import DEFAULT_SETTINGS, ModelSettings

__all__ = ["DEFAULT_SETTINGS", "ModelSettings"]
