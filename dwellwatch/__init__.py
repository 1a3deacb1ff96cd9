"""Spark analytics for a fleet of homes monitored by motion, door and battery sensors."""

__version__ = "0.1.0"
