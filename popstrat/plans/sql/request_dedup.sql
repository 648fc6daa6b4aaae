WITH one AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rk FROM scoring_requests
)
SELECT request_id,
       CASE WHEN upper(trim(sample_id, ' ' || chr(9) || chr(10) || chr(13))) = '' THEN NULL
            ELSE upper(trim(sample_id, ' ' || chr(9) || chr(10) || chr(13))) END AS sample_id,
       model_id, requested_at, received_at,
       (epoch_us(received_at) - epoch_us(requested_at)) / 1e6 AS lag_seconds
FROM one WHERE rk = 1
