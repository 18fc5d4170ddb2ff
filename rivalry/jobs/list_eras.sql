-- Era-opening releases, sorted by era string.
SELECT DISTINCT CAST(game_version AS VARCHAR) AS significant_version, version_name, release_date
FROM releases WHERE significant_balance_update AND game_version IS NOT NULL
ORDER BY significant_version
