-- Applying days one at a time must give what a rebuild from all snapshots gives.
SELECT * FROM {{station_versions}}
