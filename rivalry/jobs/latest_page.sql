-- The store's high-water mark.
SELECT max(page) AS latest_page FROM replays
