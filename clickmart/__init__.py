"""Clickstream analytics on Spark: nested web-analytics events to sessions, funnels and sales reports."""

__version__ = "0.1.0"
