SELECT risk_score, kyc_status, count(*) AS account_count, sum(credit_limit) AS total_limit,
    sum(greatest(-current_balance, 0)) AS total_drawn,
    count(*) FILTER (greatest(-current_balance, 0) > credit_limit) AS over_limit_accounts,
    total_drawn::DOUBLE / nullif(total_limit, 0)::DOUBLE AS utilisation
FROM dim_accounts
LEFT JOIN dim_customers USING (customer_id)
WHERE account_type = 'CREDIT' AND credit_limit IS NOT NULL AND current_balance IS NOT NULL
GROUP BY risk_score, kyc_status
