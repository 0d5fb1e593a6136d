"""Housing market analytics based on price history."""
