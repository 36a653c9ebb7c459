SELECT *,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
    1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER () AS f_score,
    1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS m_score
FROM ${customer_spending}
