SELECT min(d)::DATE AS date_from, max(d)::DATE AS date_to, count(*) AS total_days
FROM generate_series(DATE '2012-01-01', DATE '2016-12-31', INTERVAL 1 DAY) AS t(d)
