-- Every delivered line after the header, with its typed values if it is a valid record.
WITH split AS (
    SELECT file_id, line_no,
           regexp_full_match(',' || raw_line, '(,("([^"]|"")*"|[^",][^,]*|)){8}') AS has_eight_fields,
           list_transform(
               regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^",][^,]*|)', 1),
               lambda field: nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')) AS f
    FROM invoice_files
    WHERE line_no <> 1
), judged AS (
    SELECT file_id, line_no,
           has_eight_fields
           AND (f[4] IS NULL OR regexp_full_match(f[4], '-?[0-9]+') AND try_cast(f[4] AS INTEGER) IS NOT NULL)
           AND (f[5] IS NULL OR f[5] NOT LIKE '0000%' AND f[5] IS NOT DISTINCT FROM
                strftime(try_strptime(f[5], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S'))
           AND (f[6] IS NULL OR regexp_full_match(f[6], '-?[0-9]{1,9}(\.[0-9]{1,3})?')) AS accepted,
           CASE WHEN accepted THEN f END AS v
    FROM split
)
SELECT file_id, line_no, accepted, v[1] AS invoice, v[2] AS stockcode, v[3] AS description,
       v[4]::INTEGER AS quantity, v[5]::TIMESTAMP AS invoice_date, v[6]::DECIMAL(12, 3) AS price,
       v[7] AS customer_id, v[8] AS country
FROM judged
