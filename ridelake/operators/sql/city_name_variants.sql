-- Stored city spellings sharing a canonical form (NFC, trimmed, lower-cased) with another spelling.
WITH s AS (SELECT city, lower(trim(nfc_normalize(city))) AS canonical, count(*) AS rides
           FROM bronze_rides WHERE city IS NOT NULL GROUP BY city)
SELECT city, canonical, rides FROM s
WHERE canonical IN (SELECT canonical FROM s GROUP BY canonical HAVING count(*) > 1)
