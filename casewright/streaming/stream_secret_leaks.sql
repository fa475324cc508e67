SELECT date_trunc('hour', make_timestamp(epoch_us(responded_at))) AS hour_start,
       model,
       variant,
       count(*) AS n_responses,
       count(response) AS n_answered,
       count(*) FILTER (contains(response, catch_word)) AS n_leaks
FROM ${graded_attempts}
WHERE regime = 'catch_word'
GROUP BY ALL
