"""Dangerous-goods reporting for a warehouse network, built on Spark."""

from hazledger.reports.views import PublishedReports, Reports
from hazledger.settings import Settings
from hazledger.sources.extracts import Sources
from hazledger.sources.store import Store

__all__ = ["PublishedReports", "Reports", "Settings", "Sources", "Store"]
