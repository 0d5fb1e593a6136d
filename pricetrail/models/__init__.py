"""Models fitted on Spark. Only their coefficients and vocabularies are collected to the driver."""
