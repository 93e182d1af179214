, d AS (SELECT tool_name, count(*) AS decisions,
          count(*) FILTER (WHERE lower(decision) = 'accept') AS accepted,
          count(*) FILTER (WHERE lower(decision) = 'reject') AS rejected
        FROM decisions GROUP BY tool_name),
r AS (SELECT tool_name, count(*) AS runs, count(*) FILTER (WHERE lower(success) = 'true') AS successes
      FROM results GROUP BY tool_name),
j AS (SELECT coalesce(d.tool_name, r.tool_name) AS tool_name,
        coalesce(decisions, 0) AS decisions, coalesce(accepted, 0) AS accepted, coalesce(rejected, 0) AS rejected,
        coalesce(runs, 0) AS runs, coalesce(successes, 0) AS successes
      FROM d FULL OUTER JOIN r ON d.tool_name IS NOT DISTINCT FROM r.tool_name)
SELECT tool_name, CAST(decisions AS BIGINT) AS decisions, CAST(accepted AS BIGINT) AS accepted,
  CAST(rejected AS BIGINT) AS rejected, CAST(runs AS BIGINT) AS runs, CAST(successes AS BIGINT) AS successes,
  CASE WHEN decisions > 0 THEN CAST(round(CAST(100.0 * accepted / decisions AS DECIMAL(38,10)), 2) AS DOUBLE) END AS accept_rate_pct,
  CASE WHEN runs > 0 THEN CAST(round(CAST(100.0 * successes / runs AS DECIMAL(38,10)), 2) AS DOUBLE) END AS success_rate_pct
FROM j ORDER BY decisions DESC, tool_name NULLS FIRST
