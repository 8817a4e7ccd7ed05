"""Detector settings and the rule catalogue.

All thresholds live in one frozen dataclass whose defaults are the values the
detector is specified with. Literals are kept as Python floats so that Spark
builds DOUBLE (not DECIMAL) literals, which keeps every comparison bit-for-bit
equal between the Spark expressions and the Python fold.
"""

from __future__ import annotations

from dataclasses import dataclass

# Rule names in priority order: the first rule that holds for a row gives its label.
RULES = (
    "limit_change",
    "close_to_limit",
    "freq",
    "limit",
    "micro",
    "card_copy",
    "rounded",
    "identical",
    "geo",
    "value",
)

NORMAL_LABEL = "none"


def label_of(rule: str) -> str:
    """Alert name of a rule, e.g. ``limit`` -> ``limit_anomaly_flag``."""
    return f"{rule}_anomaly_flag"


# Every alert name the detector can emit, in priority order, normal last.
LABELS = tuple(label_of(r) for r in RULES) + (NORMAL_LABEL,)

# The seven fields of a transaction message.
TX_FIELDS = (
    "card_id",
    "user_id",
    "location_1",
    "location_2",
    "amount",
    "card_limit",
    "transaction_time",
)
TX_INT_FIELDS = ("card_id", "user_id", "card_limit")
TX_NUMBER_FIELDS = ("location_1", "location_2", "amount", "transaction_time")


@dataclass(frozen=True)
class DetectorConfig:
    """Thresholds of the ten rules and the window geometry."""

    window_seconds: int = 10
    # value: amount > value_factor * mean normal amount
    value_factor: float = 5.0
    # geo: |coordinate - mean coordinate| > geo_degrees on either axis
    geo_degrees: float = 2.0
    # freq: at least freq_min_rows transactions in the window
    freq_min_rows: int = 10
    # close_to_limit: share of the limit, and pace relative to the usual pace
    close_limit_share: float = 0.95
    close_pace_share: float = 1 / 3
    close_min_rows: int = 3
    # limit_change: share of the new limit
    limit_change_share: float = 0.85
    # micro: amounts at or below micro_amount, at least micro_min_rows of them
    micro_amount: float = 1.0
    micro_min_rows: int = 3
    # rounded: exact multiples of round_unit, at least round_min_rows of them
    round_unit: float = 100.0
    round_min_rows: int = 3
    # identical: one exact amount at least identical_min_rows times
    identical_min_rows: int = 3
    # card_copy: a signed jump of more than card_copy_degrees between neighbours
    card_copy_degrees: float = 3.0
    card_copy_min_rows: int = 2
    # event-time streaming: watermark delay
    watermark_delay: str = "5 seconds"

    @property
    def window_micros(self) -> int:
        return self.window_seconds * 1_000_000

    @property
    def window_duration(self) -> str:
        return f"{self.window_seconds} seconds"


DEFAULT_CONFIG = DetectorConfig()
