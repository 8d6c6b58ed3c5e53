"""Tunable parameters of the cleaning, detection and rollup rules."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """Rule parameters; the defaults are the production settings.

    lookback_s        trailing window of the rolling mean, in seconds (7 days)
    spike_factor      a reading is a spike above factor x its trailing mean
    spike_min_history readings the trailing window must hold before a spike can fire
    zero_run_length   zero readings in a row that make an outage
    zero_run_max_gap_s seconds between two readings above which a run of zeros ends; None for no limit
    deviation_k       standard deviations from the hour-of-week mean that make a deviation
    severity_high     |percent deviation| at or above which an alert is HIGH
    severity_medium   |percent deviation| at or above which an alert is MEDIUM
    sma_rows          daily rows in the moving average (this row and the ones before)
    readings_per_day  readings a meter is expected to send per day
    fill_value        value given to invalid readings that have no earlier valid one
    """

    lookback_s: int = 7 * 24 * 3600
    spike_factor: float = 3.0
    spike_min_history: int = 1
    zero_run_length: int = 3
    zero_run_max_gap_s: int | None = None
    deviation_k: float = 2.0
    severity_high: float = 200.0
    severity_medium: float = 75.0
    sma_rows: int = 7
    readings_per_day: int = 24
    fill_value: float = 0.0


DEFAULT = Thresholds()
