WITH increments AS (SELECT DISTINCT batch_id, metric, field, clicks FROM counter_increments),
batches AS (SELECT batch_id, row_number() OVER (ORDER BY batch_id DESC) AS age FROM (SELECT DISTINCT batch_id FROM increments)),
aged AS (SELECT * FROM increments JOIN batches USING (batch_id))
SELECT batch_id, metric, field, clicks FROM aged WHERE age <= 10
UNION ALL
SELECT (SELECT max(batch_id) FROM batches WHERE age > 10), metric, field, CAST(sum(clicks) AS BIGINT)
FROM aged WHERE age > 10 GROUP BY metric, field
