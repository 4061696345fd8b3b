SELECT user_id, bool_or(is_later AND level = 'paid') AS upgraded
FROM (${plays_around_cutoff})
WHERE level IN ('free', 'paid')
GROUP BY user_id
HAVING bool_and(level = 'free') FILTER (NOT is_later)
