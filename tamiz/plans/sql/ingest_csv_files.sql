-- uses: delivered_records
SELECT
    file_id, coleccion,
    count(status) AS records,
    count(*) FILTER (status = 'good') AS good,
    count(*) FILTER (status = 'malformed') AS malformed,
    count(*) FILTER (status = 'invalid') AS invalid,
    count(DISTINCT c[1]) FILTER (status = 'good') AS patients
FROM (SELECT DISTINCT file_id, coleccion FROM ficheros) LEFT JOIN delivered_records USING (file_id, coleccion)
GROUP BY ALL
