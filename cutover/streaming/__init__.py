"""Streaming conversion and reconciliation."""
