-- Lifecycle payloads that are one JSON document, with known fields of the right JSON type.
WITH docs AS (SELECT "partition", "offset", try(decode(value)) AS txt FROM lifecycle_messages)
SELECT "partition", "offset",
       json_type(txt) = 'OBJECT' AS is_object,
       CASE WHEN json_type(txt, '$.event_id') IN ('BIGINT', 'UBIGINT')
                 AND TRY_CAST(json_extract(txt, '$.event_id') AS HUGEINT) <= 9223372036854775807
            THEN TRY_CAST(json_extract(txt, '$.event_id') AS BIGINT) END AS event_id,
       CASE WHEN json_type(txt, '$.event_datetime') = 'VARCHAR' THEN json_extract_string(txt, '$.event_datetime') END
         AS event_datetime,
       CASE WHEN json_type(txt, '$.event_type') = 'VARCHAR' THEN json_extract_string(txt, '$.event_type') END
         AS event_type,
       CASE WHEN json_type(txt) = 'OBJECT' THEN CAST(len(json_keys(txt)) AS INTEGER) END AS field_count
FROM docs WHERE txt IS NOT NULL AND json_valid(txt)
