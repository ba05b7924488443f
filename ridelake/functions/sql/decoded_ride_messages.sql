-- Ride messages with their JSON payload decoded by the ingest rules.
-- doc: the first complete JSON value of the UTF-8 payload (text after it is ignored).
-- accepted: doc is an object whose present ride fields have the right JSON types
-- (DuckDB types non-negative integers as UBIGINT, negative ones as BIGINT).
decoded_ride_messages AS (
  SELECT *,
    doc IS NOT NULL AND json_type(doc) = 'OBJECT'
      AND (coalesce(t_start, 'NULL') = 'NULL'
           OR (t_start IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(doc, '$.start_time') AS HUGEINT) <= 9223372036854775807))
      AND (coalesce(t_end, 'NULL') = 'NULL'
           OR (t_end IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(doc, '$.end_time') AS HUGEINT) <= 9223372036854775807))
      AND (coalesce(t_minutes, 'NULL') = 'NULL'
           OR (t_minutes IN ('BIGINT', 'UBIGINT')
               AND TRY_CAST(json_extract(doc, '$.duration_minutes') AS HUGEINT) BETWEEN -2147483648 AND 2147483647))
      AND (coalesce(t_miles, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
           OR (t_miles = 'VARCHAR' AND json_extract_string(doc, '$.distance_miles') IN ('NaN', 'Infinity', '-Infinity')))
      AND (coalesce(t_fare, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
           OR (t_fare = 'VARCHAR' AND json_extract_string(doc, '$.fare_usd') IN ('NaN', 'Infinity', '-Infinity')))
      AS accepted
  FROM (
    SELECT *,
      json_type(doc, '$.start_time') AS t_start, json_type(doc, '$.end_time') AS t_end,
      json_type(doc, '$.duration_minutes') AS t_minutes, json_type(doc, '$.distance_miles') AS t_miles,
      json_type(doc, '$.fare_usd') AS t_fare
    FROM (
      SELECT *,
        CASE WHEN txt IS NULL THEN NULL
             WHEN json_valid(txt) THEN txt
             ELSE substr(txt, 1, list_filter(range(1, length(txt) + 1),
                                             lambda i: substr(txt, i, 1) = '}' AND json_valid(substr(txt, 1, i)))[1])
        END AS doc
      FROM (SELECT *, try(decode(value)) AS txt FROM ride_messages)))),
decoded_rides AS (
  SELECT *,
    CASE json_type(doc, '$.ride_id') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.ride_id') WHEN 'NULL' THEN NULL
         ELSE TRY_CAST(json_extract(doc, '$.ride_id') AS VARCHAR) END AS ride_id,
    CASE json_type(doc, '$.city') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.city') WHEN 'NULL' THEN NULL
         ELSE TRY_CAST(json_extract(doc, '$.city') AS VARCHAR) END AS city,
    CASE json_type(doc, '$.ride_type') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.ride_type') WHEN 'NULL' THEN NULL
         ELSE TRY_CAST(json_extract(doc, '$.ride_type') AS VARCHAR) END AS ride_type,
    epoch_ms(TRY_CAST(json_extract(doc, '$.start_time') AS BIGINT)) AS start_time,
    epoch_ms(TRY_CAST(json_extract(doc, '$.end_time') AS BIGINT)) AS end_time,
    TRY_CAST(json_extract(doc, '$.duration_minutes') AS INTEGER) AS duration_minutes,
    CASE WHEN t_miles = 'VARCHAR' THEN TRY_CAST(json_extract_string(doc, '$.distance_miles') AS FLOAT)
         ELSE CAST(TRY_CAST(json_extract(doc, '$.distance_miles') AS DOUBLE) AS FLOAT) END AS distance_miles,
    CASE WHEN t_fare = 'VARCHAR' THEN TRY_CAST(json_extract_string(doc, '$.fare_usd') AS FLOAT)
         ELSE CAST(TRY_CAST(json_extract(doc, '$.fare_usd') AS DOUBLE) AS FLOAT) END AS fare_usd,
    CASE json_type(doc, '$.driver_id') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.driver_id') WHEN 'NULL' THEN NULL
         ELSE TRY_CAST(json_extract(doc, '$.driver_id') AS VARCHAR) END AS driver_id,
    CASE json_type(doc, '$.rider_id') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.rider_id') WHEN 'NULL' THEN NULL
         ELSE TRY_CAST(json_extract(doc, '$.rider_id') AS VARCHAR) END AS rider_id
  FROM decoded_ride_messages WHERE accepted)
