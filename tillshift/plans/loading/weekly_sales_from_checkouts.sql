SELECT strftime(date_trunc('week', paid_at), '%d-%m-%y') AS week_date, region, platform,
    coalesce(segment, 'null') AS segment, customer_type,
    count(*) AS transactions, round(sum(amount_cents) * 0.01)::BIGINT AS sales
FROM (SELECT DISTINCT * FROM checkouts)
WHERE paid_at IS NOT NULL
GROUP BY ALL
