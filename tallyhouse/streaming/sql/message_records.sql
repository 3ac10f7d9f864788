-- The validated messages in order of arrival.
-- uses: validated(message_fields)
SELECT * REPLACE (CASE WHEN is_object THEN faults ELSE 'payload' END AS faults) FROM validated_message_fields
