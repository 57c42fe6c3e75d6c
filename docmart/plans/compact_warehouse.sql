-- After compaction every key is stored once.
SELECT table_name, row_count, row_count AS stored_rows FROM ({{load_warehouse}})
