"""Structured Streaming versions of the job: persons arrive as files."""

__all__ = []
