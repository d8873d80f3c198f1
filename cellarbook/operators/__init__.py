"""General-purpose DataFrame operators that Spark lacks. They are domain-independent and handle skewed keys."""
