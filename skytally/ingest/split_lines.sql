-- Every line after a header with that header, its snapshot and its fields, each null if invalid.
WITH patterns AS (
    SELECT '^date=(\d{4}-\d\d-\d\d)/hour=([01]\d|2[0-3])/[^/]+\.csv$' AS path,
           '(?s)("(?:[^"\\]|\\.)*"|[^"|][^|]*|)\|' AS field
)
SELECT line.file_path, line.line_no, first_line.line_text AS header,
       TRY_CAST(regexp_extract(line.file_path, path, 1) AS DATE) AS date,
       TRY_CAST(regexp_extract(line.file_path, path, 2) AS INTEGER) AS hour,
       CASE WHEN regexp_full_match(line.line_text || '|', '(?:' || field || ')*') THEN [
           CASE WHEN cell[1] = '"' THEN regexp_replace(cell[2:-2], '\\(["\\])', '\1', 'g')
                ELSE cell
           END
           FOR cell IN regexp_extract_all(line.line_text || '|', field, 1)
       ] END AS fields
FROM patterns, flight_csv_lines line
LEFT JOIN flight_csv_lines first_line
    ON first_line.file_path = line.file_path AND first_line.line_no = 1
WHERE line.line_no > 1
