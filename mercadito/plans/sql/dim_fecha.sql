-- The default calendar, 2024-01-01 to 2025-12-31, with English month and weekday names (DuckDB dialect).
SELECT
    CAST(d AS DATE) AS fecha,
    CAST(year(d) AS BIGINT) AS anio,
    CAST(quarter(d) AS BIGINT) AS trimestre,
    CAST(month(d) AS BIGINT) AS mes,
    strftime(d, '%B') AS nombre_mes,
    CAST(day(d) AS BIGINT) AS dia,
    strftime(d, '%A') AS dia_semana
FROM generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d)
