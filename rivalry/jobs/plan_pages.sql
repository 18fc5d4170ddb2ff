-- Cursors from the resume cursor up to the newest feed cursor, step 700.
WITH first AS (SELECT coalesce(max(page) + 700, 1711497600 - 700) AS c FROM replays),
stop AS (SELECT max(cursor) + 700 AS e FROM feed_pages)
SELECT CAST(unnest(generate_series(first.c, stop.e - 1, 700)) AS BIGINT) AS cursor FROM first, stop WHERE first.c < stop.e
