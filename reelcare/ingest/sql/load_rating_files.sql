WITH
-- include ingest/loaded_records
SELECT folder, id, user_id, movie_id, rating, timestamp FROM loaded WHERE table_name = 'ratings'
