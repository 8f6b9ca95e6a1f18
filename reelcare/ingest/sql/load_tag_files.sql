WITH
-- include ingest/loaded_records
SELECT folder, id, user_id, movie_id, v['tag'] AS tag, timestamp FROM loaded WHERE table_name = 'tags'
