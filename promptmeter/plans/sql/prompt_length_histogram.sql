SELECT CAST(floor(prompt_length / 100) * 100 AS BIGINT) AS bin_start,
  CAST(floor(prompt_length / 100) * 100 + 100 AS BIGINT) AS bin_end, CAST(count(*) AS BIGINT) AS n
FROM prompts WHERE prompt_length IS NOT NULL AND prompt_length < 5000
GROUP BY 1, 2 ORDER BY bin_start
