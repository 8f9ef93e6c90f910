-- Every line of every distinct file, with its fields; these are null if a quote stays open.
WITH contents AS (
    SELECT DISTINCT
        file_id, coleccion, exported_at,
        regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM ficheros
    WHERE content != ''
), cut AS (
    SELECT *, regexp_extract_all(text || ',', '("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),', 1) AS pieces
    FROM (SELECT * EXCLUDE (lines), generate_subscripts(lines, 1) AS line, unnest(lines) AS text FROM contents)
    WHERE line = 1 OR text != ''
)
SELECT
    file_id, coleccion, exported_at, line,
    CASE WHEN array_to_string(pieces, ',') = text THEN [
        CASE
            WHEN piece NOT LIKE '"%' THEN piece
            ELSE replace(regexp_extract(piece, '^"((?:[^"]|"")*)"', 1), '""', '"')
                || regexp_replace(piece, '^"(?:[^"]|"")*"', '')
        END FOR piece IN pieces
    ] END AS fields
FROM cut
