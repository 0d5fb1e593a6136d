"""Jobs and queries that parse offer pages into typed offer records."""
