SELECT day, result_code, count(*) AS failures, count(DISTINCT request_id) AS orders,
       count(DISTINCT province_code) AS province_codes, coalesce(sum(fee), 0)::DOUBLE AS failed_fees,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM facts
WHERE success = 0
GROUP BY day, result_code
