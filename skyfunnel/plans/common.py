"""Parameters shared by the parameterised jobs."""

from __future__ import annotations

from skyfunnel.config import V2
from skyfunnel.plans.report import AS_OF

# Airline XX, events 2024-01-17 up to 2024-04-01 (exclusive), 31-day window.
DEFAULT = V2.with_(as_of=AS_OF)
