"""Built-in queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries never modify their input directory. Those that write use a new scratch store in the session's
shared directory, seeded from the input tables. If a query has a plain SQL equivalent,
it is stored in ``sql/`` under the query's name.
"""
