SELECT kind, country, product_category, sum(total)::BIGINT AS total, count(*) AS merged_rows,
       max(batch_id) AS last_batch_id
FROM stored_counts GROUP BY ALL
