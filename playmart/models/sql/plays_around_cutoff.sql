SELECT userid AS user_id, level, play_date >= DATE '2024-12-30' AS is_later
FROM (${user_plays})
WHERE play_date - DATE '2024-12-30' BETWEEN -28 AND 27
