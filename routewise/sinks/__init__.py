"""Sinks: JSON-lines folders, topics, REST-backed tables and JDBC tables."""
