SELECT day, province, sum(success)::BIGINT AS success
FROM named_facts
GROUP BY ALL
