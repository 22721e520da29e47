SELECT batch_id, counter_key[3:] AS "day",
       (sum(amount) FILTER (counter_key[1] = 'A' AND field_name = 'success'))::DOUBLE
           AS overview_success,
       (sum(amount) FILTER (counter_key[1] = 'B' AND field_name LIKE 'success%'))::DOUBLE
           AS hourly_success,
       (sum(amount) FILTER (counter_key[1] = 'C'))::DOUBLE AS province_success,
       (sum(amount) FILTER (counter_key[1] = 'D' AND field_name LIKE 'C:%'))::DOUBLE
           AS minute_success
FROM (SELECT DISTINCT * FROM counter_writes WHERE regexp_full_match(counter_key, '[ABCD]-[0-9]{8}'))
GROUP BY ALL
HAVING NOT coalesce(overview_success = hourly_success AND hourly_success = province_success
                    AND province_success = minute_success, false)
