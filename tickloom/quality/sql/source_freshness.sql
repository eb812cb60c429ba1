SELECT run_id, run_time::TIMESTAMP AS run_time, newest::TIMESTAMP AS newest_processed_at,
       (epoch_us(run_time) - epoch_us(newest)) / 3600e6 AS age_hours,
       CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END
           AS status
FROM (
    SELECT *, (SELECT max(processed_at) FROM ticks WHERE processed_at <= run_time) AS newest
    FROM build_runs
)
