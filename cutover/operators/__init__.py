"""Distributed operators: ranking, reconciliation, reports, lookups, profiles, run history, upsert."""
