"""Persistent tables that are updated incrementally. All updates are idempotent."""
