"""A medallion (bronze, silver, gold) data lake for market quotes, built with PySpark."""

from quotelake.lake import Lake
from quotelake.session import build_session

__all__ = ["Lake", "build_session"]
