"""PySpark analytics for sales, stock and debt, built on distributors' daily CSV feeds."""

from tallyhouse.period import ReportingPeriod
from tallyhouse.sources.feeds import MASTER, SALES, STOCK, FeedError
from tallyhouse.sources.landing import LandingZone
from tallyhouse.sources.warehouse import Warehouse

__all__ = [
    "MASTER",
    "SALES",
    "STOCK",
    "FeedError",
    "LandingZone",
    "ReportingPeriod",
    "Warehouse",
]
