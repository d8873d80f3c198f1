-- The winners in one sentence.
SELECT concat('The top two most profitable brands are ', string_agg(brand_name, ' and ' ORDER BY rank),
              ' with total revenues of $',
              string_agg(regexp_replace(transaction_value::DECIMAL(38, 2)::VARCHAR, '0$', ''), ' and $' ORDER BY rank),
              '.') AS summary
FROM two_most_profitable_brands
