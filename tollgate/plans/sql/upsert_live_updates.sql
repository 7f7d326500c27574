WITH raw AS (FROM incident_updates), $refined, $conformed, $accepted_deliveries
SELECT *, 'kept' AS action FROM $warehouse ANTI JOIN accepted USING (traffic_report_id)
UNION ALL
SELECT *, 'updated' FROM accepted SEMI JOIN warehouse_incidents USING (traffic_report_id)
UNION ALL
SELECT *, 'inserted' FROM accepted ANTI JOIN warehouse_incidents USING (traffic_report_id)
