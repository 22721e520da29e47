WITH donors AS (
    SELECT request_id, count(DISTINCT province_code) AS codes, min(province_code) AS code
    FROM parsed
    GROUP BY ALL
)
SELECT topic_name, partition_id, record_offset, codes AS codes_found,
       CASE WHEN codes = 1 THEN code END AS province_code, day, success, money::DOUBLE AS money
FROM rated JOIN donors USING (request_id)
WHERE status = 'NO_PROVINCE'
