SELECT day::DATE AS date FROM range(DATE '2021-10-01', DATE '2024-10-01', INTERVAL 1 DAY) AS days(day)
