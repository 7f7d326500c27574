SELECT count(*) AS row_count FROM warehouse_incidents
