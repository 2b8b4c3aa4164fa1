WITH reads AS (
  SELECT DISTINCT article_id, (ip, user_agent) AS visitor
  FROM {parse_access_log}
  WHERE reject_reason IS NULL AND starts_with(url, '/article') AND article_id IS NOT NULL
),
readers AS (SELECT article_id, count(*) AS n FROM reads GROUP BY article_id),
shared AS (
  SELECT a.article_id, b.article_id AS related_id, count(*) AS shared_readers
  FROM reads a JOIN reads b ON a.visitor = b.visitor AND a.article_id <> b.article_id
  GROUP BY a.article_id, b.article_id
),
scored AS (
  SELECT s.*, shared_readers / (a.n + b.n - shared_readers) AS similarity
  FROM shared s JOIN readers a ON s.article_id = a.article_id JOIN readers b ON s.related_id = b.article_id
)
SELECT article_id,
  row_number() OVER (PARTITION BY article_id ORDER BY similarity DESC, shared_readers DESC, related_id)::INT AS position,
  related_id, shared_readers, similarity
FROM scored
QUALIFY position <= 10
