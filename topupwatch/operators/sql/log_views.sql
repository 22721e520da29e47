-- Views of the log: its parsed fields, each record's status, the facts, and each order's trail.
WITH json_objects AS (
    -- DuckDB also accepts trailing commas, NaN and Infinity, which standard JSON does not.
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^[ \t\r\n]*\{')
                    AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'),
                                           '(?i),\s*[\]}]|nan|inf')
                   THEN payload END AS document
    FROM recharge_log
),
members AS (
    -- Reversed, so that the first match of a repeated name is the last one written.
    SELECT *, list_reverse(json_keys(document)) AS names,
           list_reverse(json_extract_string(document, '$.*')) AS texts
    FROM json_objects
),
parsed AS (
    SELECT *, document IS NOT NULL AS is_object,
           texts[list_position(names, 'serviceName')] AS service_name,
           texts[list_position(names, 'bussinessRst')] AS result_code,
           texts[list_position(names, 'chargefee')] AS fee_text,
           texts[list_position(names, 'requestId')] AS request_id,
           texts[list_position(names, 'receiveNotifyTime')] AS receive_time,
           texts[list_position(names, 'provinceCode')] AS province_code,
           texts[list_position(names, 'channelCode')] AS channel_code,
           texts[list_position(names, 'retryOf')] AS retry_of
    FROM members
),
typed AS (
    SELECT *, coalesce(lower(service_name) = 'rechargenotifyreq', false) AS is_notification,
           CASE WHEN regexp_full_match(fee_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND abs(TRY_CAST(trim(fee_text) AS DECIMAL(38,20))) < 1000000000000
                THEN TRY_CAST(trim(fee_text) AS DECIMAL(38,20))::DECIMAL(24,6) END AS fee,
           CASE WHEN regexp_matches(request_id, '^[0-9]{17}') AND request_id[1:4] <> '0000'
                THEN try_strptime(request_id[1:14] || '.' || request_id[15:17], '%Y%m%d%H%M%S.%g')
           END AS started_at,
           CASE WHEN regexp_full_match(receive_time, '[0-9]{17}') AND receive_time[1:4] <> '0000'
                THEN try_strptime(receive_time[1:14] || '.' || receive_time[15:17], '%Y%m%d%H%M%S.%g')
           END AS notified_at
    FROM parsed
),
rated AS (
    SELECT *, request_id[1:8] AS "day", request_id[9:10] AS "hour", request_id[11:12] AS "minute",
           (result_code = '0000')::BIGINT AS success,
           CASE WHEN result_code = '0000' THEN fee ELSE 0 END AS money,
           CASE WHEN result_code = '0000' THEN epoch_ms(notified_at) - epoch_ms(started_at)
                ELSE 0 END AS cost_ms,
           CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'EMPTY'
                WHEN NOT is_object THEN 'BAD_JSON'
                WHEN service_name IS NULL THEN 'NO_SERVICE'
                WHEN NOT is_notification THEN 'SKIP'
                WHEN result_code IS NULL THEN 'NO_RESULT'
                WHEN started_at IS NULL THEN 'BAD_REQUEST_ID'
                WHEN notified_at IS NULL THEN 'BAD_RECEIVE_TIME'
                WHEN fee IS NULL AND (fee_text IS NOT NULL OR result_code = '0000') THEN 'BAD_FEE'
                WHEN province_code IS NULL THEN 'NO_PROVINCE'
                ELSE 'OK' END AS status
    FROM typed
),
facts AS (SELECT * FROM rated WHERE status = 'OK'),
named_facts AS (
    SELECT facts.*, coalesce(province_name, province_code) AS province
    FROM facts LEFT JOIN province_codes USING (province_code)
),
loosely_counted AS (
    SELECT * FROM rated WHERE is_notification AND result_code IS NOT NULL AND length(request_id) >= 8
),
order_steps AS (
    SELECT request_id, strftime(started_at, '%Y%m%d') AS "day", channel_code,
           status = 'OK' AS notified, is_notification AND status <> 'OK' AS malformed,
           coalesce(lower(service_name) = 'sendrechargereq', false) AS requested,
           coalesce(lower(service_name) = 'paynotifyreq' AND success = 1, false) AS is_paid,
           CASE WHEN is_paid THEN fee END AS paid,
           CASE WHEN status = 'OK' AND success = 1 THEN fee END AS credited
    FROM rated
    WHERE request_id IS NOT NULL
),
order_trails AS (
    SELECT request_id, day, min(channel_code) AS channel_code, bool_or(s.requested) AS requested,
           bool_or(s.is_paid) AS is_paid, max(s.paid) AS paid, bool_or(s.notified) AS notified,
           bool_or(s.malformed) AS malformed, max(credited) AS credited
    FROM order_steps s
    WHERE s.requested OR s.is_paid OR s.notified OR s.malformed
    GROUP BY ALL
)
