SELECT kind, batch_id, count(*) AS stored_rows, count(*) FILTER (copy = 1) AS distinct_pairs,
       sum(total)::BIGINT AS stored_total, (sum(total) FILTER (copy = 1))::BIGINT AS corrected_total
FROM (SELECT *, row_number() OVER (PARTITION BY kind, batch_id, country, product_category
                                   ORDER BY total DESC) AS copy
      FROM stored_counts)
GROUP BY kind, batch_id HAVING max(copy) > 1
