"""Predictive maintenance for machine fleets on Apache Spark."""

__version__ = "0.1.0"
