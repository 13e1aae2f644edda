SELECT DISTINCT * FROM municipality_records
