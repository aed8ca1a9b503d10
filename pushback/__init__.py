"""Flight delay reports, risk profiles and predictions on Apache Spark."""

__version__ = "0.1.0"
