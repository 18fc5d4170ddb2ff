-- The release dimension with empty patch-note links as null.
SELECT game_version, version_name, release_date, significant_balance_update, significant_rank,
       nullif(patch_notes, '') AS patch_notes
FROM releases
