"""Session attribution and browser telemetry for managed devices, built on Spark."""

__version__ = "0.1.0"
