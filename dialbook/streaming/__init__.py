"""Structured Streaming jobs that keep tables up to date as conversations and holder changes arrive.

Rows can be duplicated or arrive weeks late, and none may be dropped, so these jobs cannot use watermarks.
State is therefore kept in tables on shared storage instead of an unbounded state store. Each job
stores its state tables and checkpoint under one ``target`` and resumes from there on restart.
"""
