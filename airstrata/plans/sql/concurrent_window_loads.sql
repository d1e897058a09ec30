-- Overlapping writers must leave what a single writer leaves.
SELECT * FROM {{ingest_bronze}}
