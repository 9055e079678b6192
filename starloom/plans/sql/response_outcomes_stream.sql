WITH counts AS (
  SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS hour, kind, http_status, CAST(count(DISTINCT request_id) AS BIGINT) AS responses
  FROM api_responses GROUP BY ALL
)
SELECT hour, kind, http_status, responses,
       CAST(sum(CASE WHEN http_status <> 200 THEN responses ELSE 0 END) OVER (PARTITION BY hour, kind) AS DOUBLE)
         / sum(responses) OVER (PARTITION BY hour, kind) AS error_share
FROM counts
