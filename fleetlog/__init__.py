"""System-log analytics for a fleet of hosts, built on PySpark."""

__version__ = "0.2.0"
