-- A template: every cell of the relation as text, with the name of its column.
SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM $input) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
