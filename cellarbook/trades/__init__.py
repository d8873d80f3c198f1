"""Trade processing: order parsing, confirmation matching, valuation and the fact table."""
