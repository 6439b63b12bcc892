-- Id pairs in one location with 3-gram Jaccard at least 0.8, by brute force.
WITH r AS (
  SELECT DISTINCT ID, NAME, COUNTRY, STATE, CITY FROM brewery_current WHERE NAME <> 'UNKNOWN'
),
g AS (
  SELECT *, list_distinct([substring(NAME, i, 3) FOR i IN range(1, length(NAME) - 1)]) AS G FROM r WHERE length(NAME) >= 3
),
p AS (
  SELECT a.ID AS ID_A, b.ID AS ID_B,
         len(list_intersect(a.G, b.G)) / (len(a.G) + len(b.G) - len(list_intersect(a.G, b.G))) AS JACCARD
  FROM g a JOIN g b ON a.ID < b.ID AND a.COUNTRY IS NOT DISTINCT FROM b.COUNTRY
   AND a.STATE IS NOT DISTINCT FROM b.STATE AND a.CITY IS NOT DISTINCT FROM b.CITY
)
SELECT ID_A, ID_B, max(JACCARD) AS JACCARD FROM p GROUP BY 1, 2 HAVING max(JACCARD) >= 0.8
