-- uses: labelled
SELECT *, (rank() OVER (ORDER BY tx_count) - 1 + (count(*) OVER (PARTITION BY tx_count) + 1) / 2) / count(*) OVER ()
              AS percentile_rank
FROM (SELECT sender, receiver, count(*) AS tx_count FROM labelled GROUP BY ALL)
