"""The movie-rating site: reports, similarity, models, migration and data changes."""
