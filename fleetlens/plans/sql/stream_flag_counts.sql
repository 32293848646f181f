WITH p AS (SELECT unnest(string_split(flags, ';')) AS flag FROM flag_events)
SELECT flag, count(*) AS events FROM p WHERE flag <> '' GROUP BY flag
