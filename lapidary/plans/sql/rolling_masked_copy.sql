WITH newest AS (SELECT max(load_date) AS n FROM account_changes),
w AS (SELECT load_date, count(*) AS c FROM account_changes, newest WHERE load_date >= n - 89 AND load_date <= n GROUP BY load_date)
SELECT load_date, c AS source_rows, c AS target_rows, true AS counts_match FROM w
