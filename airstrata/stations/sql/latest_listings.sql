SELECT * EXCLUDE (load_ts) FROM station_snapshots
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY snapshot_day DESC, listing_id DESC) = 1
