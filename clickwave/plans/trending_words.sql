WITH counts AS (
  SELECT CAST(epoch_ms(epoch_ms(l.arrived_at)) AS DATE) AS day, t.word, count(*) AS a
  FROM {tokenize} t JOIN (SELECT DISTINCT line_id, arrived_at FROM text_lines) l USING (line_id) GROUP BY ALL
),
days AS (
  SELECT d.day, d.n, (SELECT sum(a) FROM counts c WHERE c.day BETWEEN d.day - 7 AND d.day - 1) AS m
  FROM (SELECT day, sum(a) AS n FROM counts GROUP BY day) d
),
scored AS (
  SELECT day, word, a, coalesce((SELECT sum(c.a) FROM counts c WHERE c.word = w.word AND c.day BETWEEN w.day - 7 AND w.day - 1), 0) AS b, n, m
  FROM counts w JOIN days USING (day) WHERE m > 0
),
candidates AS (
  SELECT day, word, a, b, 2 * (a * ln(a * (n + m) / (n * (a + b))) + CASE WHEN b = 0 THEN 0 ELSE b * ln(b * (n + m) / (m * (a + b))) END) AS score
  FROM scored WHERE a * m > b * n
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY round(score, 9) DESC, word) AS INTEGER) AS position, word, a AS count, CAST(b AS BIGINT) AS count_before, score
FROM candidates QUALIFY position <= 20
