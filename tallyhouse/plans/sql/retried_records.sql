-- The error log's records, validated.
-- uses: validated(logged_rejects)
SELECT * FROM validated_logged_rejects
