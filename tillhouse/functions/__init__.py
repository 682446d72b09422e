"""Column expressions that use only Spark's built-in functions.

Each function takes column names and passes its whole expression to Spark as a single SQL string.
This needs one JVM call, whereas composing `Column` objects needs dozens.
"""
