-- Messages, rejections and NULL-or-blank rejections per UTC arrival day and partition.
WITH {decoded_ride_messages}
SELECT CAST("timestamp" AS DATE) AS arrival_date, "partition", count(*) AS messages,
       count(*) FILTER (WHERE NOT accepted) AS rejected,
       count(*) FILTER (WHERE NOT accepted AND (value IS NULL OR coalesce(regexp_full_match(txt, '\s*'), false)))
         AS null_or_blank
FROM decoded_ride_messages GROUP BY 1, 2
