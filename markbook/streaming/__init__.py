"""Structured Streaming jobs: ingest, quarantine and live cohort mastery."""
