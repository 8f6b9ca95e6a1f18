WITH
-- include ingest/loaded_records
SELECT folder, id, v['title'] AS title, year, v['genres'] AS genres FROM loaded WHERE table_name = 'movies'
