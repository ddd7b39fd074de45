"""Default reporting dates for jobs, which callers can override.

No job result depends on the system clock, so every job is reproducible.
"""

from __future__ import annotations

from datetime import date, datetime
from typing import NamedTuple


class Run(NamedTuple):
    """A scheduled job run. It reads rows loaded before ``cutoff``, or all rows if that is None."""

    started_at: datetime
    cutoff: datetime | None = None


AS_OF = date(2025, 7, 1)

QUARTERLY_RUNS = (
    Run(datetime(2025, 1, 1, 12), cutoff=datetime(2025, 1, 1, 12)),
    Run(datetime(2025, 4, 1, 12), cutoff=datetime(2025, 4, 1, 12)),
    Run(datetime(2025, 7, 1, 12)),
)

FRESHNESS_CHECKS = (
    datetime(2025, 7, 1, 6),
    datetime(2025, 7, 1, 18),
    datetime(2025, 7, 2, 6),
)

RESTATED_PERIOD = (date(2025, 3, 1), date(2025, 4, 30))

# PII is purged for customers with no rows loaded since this time.
RETENTION_CUTOFF = datetime(2024, 7, 1)

# Models are trained on data before these dates and evaluated on the rest.
TRAINING_CUTOFF = date(2025, 4, 1)
FORECAST_START = date(2025, 6, 1)
