-- Each invoice line once.
SELECT DISTINCT * EXCLUDE (batch_id, loaded_at) FROM bronze_online_retail
