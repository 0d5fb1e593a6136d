"""Load jobs and queries for price history."""
