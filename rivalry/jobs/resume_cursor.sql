-- First cursor a restarted ingest must fetch.
SELECT CAST(coalesce(max(page) + 700, 1711497600 - 700) AS BIGINT) AS next_cursor FROM replays
