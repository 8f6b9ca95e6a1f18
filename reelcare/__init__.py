"""Spark jobs for a movie-rating site and an appointment-based clinic."""

__version__ = "0.1.0"
