"""DataFrame-to-DataFrame transformations.

Operators don't read sources or write outputs. Multi-pass operators run eagerly and materialize
intermediate results in the shared working directory.
"""
