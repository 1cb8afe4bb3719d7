-- uses: current_rows, listed_cities
SELECT (3 - grouping(event_date) - grouping(city) - grouping(oper_type))::INT AS level, event_date, city, oper_type,
    count(*) AS operation_count, count(*) FILTER (oper_result = 'REJECT') AS decline_count,
    count(DISTINCT card_num) AS card_count,
    coalesce(sum(amount) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS turnover
FROM (SELECT *, transaction_date::DATE AS event_date FROM current_rows)
LEFT JOIN listed_cities USING (terminal, file_date)
GROUP BY ROLLUP (event_date, city, oper_type)
