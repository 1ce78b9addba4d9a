-- use: responses
SELECT response_id, page, pos, name, nameCode, current_ranking, current_points, previous_ranking, previous_points, growth_point
FROM kept_items
