"""Structured Streaming versions of staging and the sales aggregates."""

__all__ = []
