-- Matches per reported release; known when the release is in the dimension.
SELECT r.game_version, v.version_name, v.game_version IS NOT NULL AS known, count(*) AS n_games
FROM replays r LEFT JOIN releases v ON r.game_version = v.game_version
GROUP BY ALL ORDER BY r.game_version NULLS FIRST
