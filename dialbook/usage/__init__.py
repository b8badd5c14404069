"""Service usage analytics."""
