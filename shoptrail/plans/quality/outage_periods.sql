WITH down AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, timestamp) AS slot, count(*) AS requests,
           count(*) FILTER (failed) AS errors,
           count(*) FILTER (failed AND kind = 'purchase') AS checkouts,
           sum(total_price) FILTER (failed) AS value
    FROM (SELECT *, response_code BETWEEN 500 AND 599 AS failed FROM archive)
    WHERE timestamp IS NOT NULL
    GROUP BY slot HAVING errors >= 3 AND 5 * errors > requests
)
SELECT min(slot) AS outage_start, max(slot) + INTERVAL 30 MINUTE AS outage_end,
       sum(requests)::BIGINT AS requests, sum(errors)::BIGINT AS server_errors,
       sum(checkouts)::BIGINT AS failed_checkouts, coalesce(sum(value), 0)::DOUBLE AS failed_value
FROM (SELECT *, epoch(slot) - 1800 * row_number() OVER (ORDER BY slot) AS run FROM down)
GROUP BY run
