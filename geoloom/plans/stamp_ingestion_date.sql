SELECT *, DATE '2025-10-15' AS ingestion_date FROM state_records
