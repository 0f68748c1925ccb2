SELECT date_trunc('month', pulled_at) AS month, count(DISTINCT run_id)::BIGINT AS runs,
  sum(calls)::BIGINT AS calls, sum(calls) > 1000 AS over_budget
FROM manifest GROUP BY 1
