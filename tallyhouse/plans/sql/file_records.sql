-- The validated file records in loading order.
-- uses: validated(csv_read_records)
SELECT *, row_number() OVER (ORDER BY file_name, line_number) AS turn FROM validated_csv_read_records
