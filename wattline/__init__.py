"""wattline: Spark-native analytics for interval meter readings.

Raw gateway deliveries land in a Bronze table with lineage, are cleaned into
Silver (typed, de-duplicated, validated, forward-filled, household-enriched
and flagged for spikes, extended zero runs and weekly-pattern deviations), and
are rolled up into Gold tables, alerts and reports.  Every operator is a lazy
``DataFrame -> DataFrame`` function built from Spark's own operators, so the
same code runs on a laptop and on a large cluster.
"""

from wattline.config import Thresholds

__all__ = ["Thresholds"]
