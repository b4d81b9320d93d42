"""Batch jobs: backfills, maintenance, audits and reports."""
