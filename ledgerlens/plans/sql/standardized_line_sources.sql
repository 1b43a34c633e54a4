-- Raw lines (without a file) and accepted delivered records, with gaps filled and descriptions capitalised.
-- uses: import_invoice_files
SELECT * REPLACE (
    coalesce(array_to_string(list_transform(
        regexp_extract_all(coalesce(description, 'Unknown'), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
        lambda piece: if(regexp_matches(piece, '[\p{L}\p{N}]'), upper(left(piece, 1)) || lower(substr(piece, 2)), piece)
    ), ''), '') AS description,
    coalesce(customer_id, 'Guest') AS customer_id)
FROM (
    SELECT * FROM invoice_lines
    UNION ALL BY NAME
    SELECT * EXCLUDE (line_no, accepted, raw_line)
    FROM import_invoice_files JOIN invoice_files USING (file_id, line_no)
    WHERE accepted
)
