-- Lifecycle messages decoded by the ingest rules: the first complete JSON value of the UTF-8
-- payload must be an object whose event_id, when present, is a JSON integer in int range.
decoded_lifecycle_messages AS (
  SELECT *,
    doc IS NOT NULL AND json_type(doc) = 'OBJECT'
      AND (coalesce(json_type(doc, '$.event_id'), 'NULL') = 'NULL'
           OR (json_type(doc, '$.event_id') IN ('BIGINT', 'UBIGINT')
               AND TRY_CAST(json_extract(doc, '$.event_id') AS HUGEINT) BETWEEN -2147483648 AND 2147483647))
      AS accepted
  FROM (
    SELECT *,
      CASE WHEN txt IS NULL THEN NULL
           WHEN json_valid(txt) THEN txt
           ELSE substr(txt, 1, list_filter(range(1, length(txt) + 1),
                                           lambda i: substr(txt, i, 1) = '}' AND json_valid(substr(txt, 1, i)))[1])
      END AS doc
    FROM (SELECT *, try(decode(value)) AS txt FROM lifecycle_messages))),
lifecycle_events AS (
  SELECT TRY_CAST(json_extract(doc, '$.event_id') AS INTEGER) AS event_id,
         CASE WHEN regexp_full_match(dts, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(dts, '%Y-%m-%d-%H-%M-%S') END AS event_datetime,
         etype AS event_type,
         arrived_at
  FROM (
    SELECT doc, "timestamp" AS arrived_at,
      CASE json_type(doc, '$.event_datetime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.event_datetime')
           WHEN 'NULL' THEN NULL ELSE TRY_CAST(json_extract(doc, '$.event_datetime') AS VARCHAR) END AS dts,
      CASE json_type(doc, '$.event_type') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.event_type')
           WHEN 'NULL' THEN NULL ELSE TRY_CAST(json_extract(doc, '$.event_type') AS VARCHAR) END AS etype
    FROM decoded_lifecycle_messages WHERE accepted))
