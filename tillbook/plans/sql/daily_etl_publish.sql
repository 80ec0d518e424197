-- uses: deliveries/parsed_files
-- uses: plans/daily_runs
SELECT *, max(run_date) FILTER (status = 'published') OVER (ORDER BY run_date) AS live_run FROM runs
