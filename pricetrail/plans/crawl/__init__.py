"""Queries over saved searches and their listing pages."""
