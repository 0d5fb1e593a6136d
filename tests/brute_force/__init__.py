"""Row-by-row reference implementations of queries that SQL can't express.

They share no code with the library.
"""
