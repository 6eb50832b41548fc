"""KPIs, audits and models for mesh Wi-Fi optimizer logs, built on Apache Spark.

Importing the package does not start a Spark session. See the README for an overview.
"""

__version__ = "0.1.0"
