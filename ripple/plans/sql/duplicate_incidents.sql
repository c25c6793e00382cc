SELECT incident_id, count(*) AS copies, count(DISTINCT incidents) = 1 AS identical
FROM incidents GROUP BY incident_id HAVING count(*) >= 2
