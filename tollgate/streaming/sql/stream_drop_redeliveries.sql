SELECT DISTINCT * EXCLUDE (delivery_id, received_at) FROM incident_updates
