"""Readers of the landed tables and the sinks the jobs write."""
