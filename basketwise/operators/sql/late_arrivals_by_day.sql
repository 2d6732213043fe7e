-- Rows, undated rows, late rows and the longest delay per load day.
SELECT CAST(loaded_at AS DATE) AS load_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE t_dat IS NULL) AS undated_rows,
       COUNT(*) FILTER (WHERE CAST(loaded_at AS DATE) - CAST(t_dat AS DATE) > 1) AS late_rows,
       CAST(MAX(CAST(loaded_at AS DATE) - CAST(t_dat AS DATE)) AS INTEGER) AS max_delay_days
FROM purchases GROUP BY 1
