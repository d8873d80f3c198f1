-- The first two of the ranking.
SELECT * FROM most_profitable_brands WHERE rank <= 2
