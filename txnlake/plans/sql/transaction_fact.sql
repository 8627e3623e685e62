WITH
-- include: fact
SELECT * EXCLUDE (file_name, landed_at) FROM fact
