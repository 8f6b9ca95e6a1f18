"""Clinic pipelines: loading, integrity checks, reports, scheduling, form processing and models."""
