"""Structured Streaming jobs: live trip counts and report, and raw-zone change handling."""
