WITH totals AS (
    SELECT counter_key, field_name, sum(amount)::DOUBLE AS amount
    FROM (SELECT DISTINCT * FROM counter_writes)
    GROUP BY ALL
),
known AS (
    SELECT *, CASE WHEN regexp_full_match(counter_key, '[ABCDS]-[0-9]{8}') AND CASE counter_key[1]
                       WHEN 'A' THEN field_name IN ('total', 'success', 'money', 'cost')
                       WHEN 'B' THEN regexp_full_match(field_name, '(total|success)[0-9]{2}')
                       WHEN 'C' THEN true
                       WHEN 'D' THEN regexp_full_match(field_name, '[CM]:[0-9]{4}')
                       ELSE field_name = '' END
                   THEN counter_key[1] END AS "family"
    FROM totals
)
SELECT counter_key, field_name, family,
       CASE WHEN family IS NOT NULL THEN counter_key[3:] END AS "day",
       CASE family WHEN 'B' THEN field_name[-2:] WHEN 'D' THEN field_name[3:4] END AS "hour",
       CASE family WHEN 'D' THEN field_name[5:6] END AS "minute",
       CASE family WHEN 'C' THEN field_name END AS province,
       CASE WHEN family IS NULL THEN 'unknown'
            WHEN family = 'A' THEN field_name
            WHEN family = 'B' THEN field_name[:-3]
            WHEN family = 'D' AND field_name[1] = 'M' THEN 'money'
            ELSE 'success' END AS measure,
       amount
FROM known
