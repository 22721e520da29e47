SELECT province_code, coalesce(province_name, province_code) AS province,
       province_name IS NOT NULL AS known, count(day) AS total,
       min(day) AS first_day, max(day) AS last_day
FROM facts FULL JOIN province_codes USING (province_code)
GROUP BY ALL
