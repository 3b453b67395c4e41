"""Multi-tenant sales forecasting and staff planning from restaurant bills, built on Spark."""

from tillcast.session import build_session
from tillcast.sources.inputs import Source

__all__ = ["Source", "build_session"]
