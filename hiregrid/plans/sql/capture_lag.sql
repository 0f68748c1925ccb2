, c AS (
  SELECT posting_id, pulled_at,
    CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
         THEN try_strptime(created_date, '%Y-%m-%dT%H:%M:%SZ') END AS created_at
  FROM winners
)
SELECT posting_id, created_at, pulled_at, trunc((epoch_us(pulled_at) - epoch_us(created_at)) / 3600000000)::BIGINT AS lag_hours FROM c
