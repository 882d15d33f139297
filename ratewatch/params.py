"""Acquisition parameters and their defaults.

``B`` (buff_size) is the block size in events, ``W`` (window_size) the number of
events in a rate window, ``T`` (anomaly_threshold) the high/low factor against
the baseline (0 disables detection) and ``M`` (max_median_frequency) the ceiling
for a block median in Hz.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Params:
    buff_size: int = 90
    window_size: int = 10
    anomaly_threshold: float = 2.0
    max_median_frequency: float = 1.0
    save_all: bool = True

    def __post_init__(self) -> None:
        if not (2 <= self.window_size <= self.buff_size):
            raise ValueError("window_size must satisfy 2 <= W <= B")
        if self.anomaly_threshold < 0:
            raise ValueError("anomaly_threshold must be >= 0")

    @property
    def centre_lag(self) -> int:
        """L = (B - 1) div 2: how far the tested rate lags the trigger event."""
        return (self.buff_size - 1) // 2


# Collector defaults, used for sessions that have no settings row.
DEFAULTS = Params()

# Acquisition software version written into new buffer files.
WRITER_VERSION = "0.3.4"

# Status values of a session's block medians.
STATUS_NORMAL = "NORMAL"
STATUS_EXCEEDED = "MEDIAN_FREQUENCY_EXCEEDED"
