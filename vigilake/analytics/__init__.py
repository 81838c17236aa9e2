"""Detections, dashboards and health checks, implemented as DataFrame transformations."""
