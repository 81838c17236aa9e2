"""Vigilake: a lakehouse for security telemetry, built on PySpark.

Login, firewall and API gateway messages land raw in Bronze, are parsed into Silver and are aggregated over
sliding windows into Gold. Maintenance, reports, health checks and detections run on the same tables.
"""

__version__ = "0.1.0"
