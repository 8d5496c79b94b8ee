"""General-purpose DataFrame operators. All are sport-agnostic and handle skewed keys."""
