-- The fields of every completed profile that both rule sets read the same way.
-- uses: classified_documents
SELECT document_id AS user_id, verdict, min_text, max_text, wish,
       CASE WHEN json_type(wish, '$.status') NOT IN ('ARRAY', 'OBJECT') THEN wish ->> '$.status' END AS status,
       CASE WHEN json_type(wish, '$.managementLevel') = 'ARRAY' THEN wish ->> '$.managementLevel[*]' END
           AS management_level,
       CASE WHEN json_type(wish, '$.domains') = 'ARRAY' THEN wish ->> '$.domains[*]' END AS domains,
       CASE WHEN json_type(wish, '$.locations') = 'ARRAY' THEN wish ->> '$.locations[*]' END AS locations
FROM (SELECT *, json_extract(doc, '$.preferences') AS wish FROM classified_documents)
WHERE verdict IN ('ok', 'bad_bound')
