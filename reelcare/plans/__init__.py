"""Utilities for multi-step jobs: truncating lineage safely and running independent steps concurrently."""
