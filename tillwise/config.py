"""Parameters of the demand, purchasing and staffing models, with their defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class DemandConfig:
    """How sales turn into staffing demand."""

    service_rate: int = 4          # bills one person serves in a half-hour slot
    quantile: float = 0.75         # demand quantile over observed dated slots
    open_seconds: int = 10 * 3600  # 10:00:00, first slot of the operating day
    close_seconds: int = 1 * 3600  # 01:00:00, end of the operating day (next calendar day)


@dataclass(frozen=True)
class PurchasingConfig:
    """Safety stock and defaults of the weekly purchase order."""

    safety_stock: float = 0.20             # sigma: order (1 + sigma) x p75 weekly demand
    default_capacity: float = 1e9          # capacity of an ingredient with no storage row
    warning_pct: float = 85.0              # storage band thresholds
    overflow_pct: float = 100.0


@dataclass(frozen=True)
class StaffingConfig:
    """Planning horizon and the labour rules of one shift day."""

    horizon_start: dt.date = dt.date(2024, 1, 1)
    horizon_days: int = 14
    slots_per_day: int = 30        # 10:00 .. 00:30 starts, half an hour each
    slot_hours: float = 0.5
    max_run: int = 12              # at most 12 of any 13 consecutive slots
    max_span: int = 16             # first to last worked slot spans at most 16
    min_worked: int = 6            # a worked day has at least 6 worked slots
    overtime_margin: float = 16.0  # cap = guarantee + 16 h
    tolerance: float = 0.01        # hour checks allow this slack


DEMAND = DemandConfig()
PURCHASING = PurchasingConfig()
STAFFING = StaffingConfig()
