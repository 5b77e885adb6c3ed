"""Hourly ELT and analytics for polled community listings and news front pages, on Spark."""

__version__ = "0.1.0"
