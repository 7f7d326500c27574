(SELECT * REPLACE (published_date::TIMESTAMP AS published_date,
                   traffic_report_status_date_time::TIMESTAMP AS traffic_report_status_date_time)
 FROM warehouse_incidents)
