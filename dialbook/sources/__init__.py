"""Readers for the operational tables and call sheets, plus source validation and snapshots."""
