-- All values of each year and of all time, in which the rank of an estimate can be looked up.
SELECT pollutant, coalesce(year, 'all') AS period, list(value ORDER BY value) AS ascending
FROM (SELECT *, strftime(ts_utc, '%Y') AS year FROM {{silver}})
GROUP BY pollutant, ROLLUP (year)
