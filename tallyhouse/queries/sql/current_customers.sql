-- Each customer's current master row: the last landed, and of those the least.
SELECT * FROM ${ranked_master}
WHERE cliente IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cliente ORDER BY precedence) = 1
