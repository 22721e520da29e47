SELECT day, count(*) FILTER (success = 1) AS legacy_success,
       count(*) FILTER (success = 1 AND status = 'OK') AS current_success,
       count(*) FILTER (success = 1 AND status = 'BAD_REQUEST_ID') AS bad_request_id,
       count(*) FILTER (success = 1 AND status = 'BAD_RECEIVE_TIME') AS bad_receive_time,
       count(*) FILTER (success = 1 AND status = 'BAD_FEE') AS bad_fee,
       count(*) FILTER (success = 1 AND status = 'NO_PROVINCE') AS no_province
FROM loosely_counted
GROUP BY ALL
