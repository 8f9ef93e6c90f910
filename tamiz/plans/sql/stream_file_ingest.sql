-- uses: ingest_csv_files
SELECT
    coleccion, make_timestamp(epoch_us(exported_at))::DATE AS export_day, count(*) AS files,
    sum(good)::BIGINT AS good, sum(malformed)::BIGINT AS malformed, sum(invalid)::BIGINT AS invalid
FROM ingest_csv_files JOIN (SELECT DISTINCT file_id, exported_at FROM ficheros) USING (file_id)
GROUP BY ALL
