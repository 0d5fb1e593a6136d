"""Jobs and queries over stock quotes."""
