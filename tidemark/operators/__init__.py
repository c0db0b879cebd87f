"""Relational and event-time operators: ``DataFrame -> DataFrame`` functions."""
