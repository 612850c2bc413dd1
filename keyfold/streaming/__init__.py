"""Structured Streaming versions of the reconciliation and its monitors."""
