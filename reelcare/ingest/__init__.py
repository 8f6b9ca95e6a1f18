"""Loading delivered movie, rating, tag and user files into typed tables."""
