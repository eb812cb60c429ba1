SELECT date_key, feature, count(value + label) AS pair_count,
       CASE WHEN count(DISTINCT value) FILTER (label IS NOT NULL) > 1
                 AND count(DISTINCT label) FILTER (value IS NOT NULL) > 1
            THEN corr(value, label) END AS correlation,
       avg(value) FILTER (label = 1) AS mean_when_up,
       avg(value) FILTER (label = 0) AS mean_when_not_up
FROM $indicator_values
GROUP BY ALL
