"""The named queries: operators, models and jobs set up with this business's dates and dimensions.

Every query is a function of a session and a data folder that returns a DataFrame. Those that store
tables also take a `Warehouse`, and use a scratch one if none is given. Beside each query that SQL can
state lies a `.sql` file of the same name, which says the same for DuckDB and is what the tests compare
the query with.
"""
