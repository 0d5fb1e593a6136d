"""Text corpus preprocessing for language model training.

Operators take DataFrames; `queries` applies each one to the tables in a data directory. Nothing
outside this subpackage imports it. See README.md in this directory for the available operators.
"""
