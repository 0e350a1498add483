SELECT table_name, month, count(*) AS rows_before,
       count(*) FILTER (starts_with(subject, 'test') AND length(subject) > 4) AS rows_deleted,
       rows_before - rows_deleted AS rows_kept
FROM ${monthly_rows}
GROUP BY table_name, month
