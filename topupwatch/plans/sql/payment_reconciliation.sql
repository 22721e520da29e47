WITH judged AS (
    SELECT *, CASE WHEN day IS NULL THEN 'bad_request_id'
                   WHEN is_paid AND paid IS NULL THEN 'payment_fee_unusable'
                   WHEN malformed AND credited IS NULL THEN 'outcome_malformed' END AS doubt
    FROM order_trails WHERE is_paid OR credited IS NOT NULL
)
SELECT day,
       CASE WHEN doubt IS NOT NULL THEN doubt
            WHEN paid = credited THEN 'matched' WHEN paid <> credited THEN 'amounts_differ'
            WHEN paid IS NULL THEN 'credited_unpaid' WHEN notified THEN 'paid_but_failed'
            ELSE 'paid_without_outcome' END AS finding,
       count(*) AS orders, coalesce(sum(paid), 0)::DOUBLE AS paid_money,
       coalesce(sum(credited), 0)::DOUBLE AS credited_money,
       sum(if(doubt IS NULL, coalesce(paid, 0) - coalesce(credited, 0), 0))::DOUBLE AS owed
FROM judged
GROUP BY ALL
