SELECT user_id, NOT bool_or(is_later) AS churned
FROM (${plays_around_cutoff})
GROUP BY user_id
HAVING bool_or(NOT is_later)
