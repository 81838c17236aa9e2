"""Reusable DataFrame transformations shared by the streams, jobs and analytics."""
