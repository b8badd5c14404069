"""Sinks with atomic writes that are safe to retry after an interrupted run."""
