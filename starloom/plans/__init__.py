"""The warehouse's batch jobs, organised by subject area.

A job is a function of `(spark, source_dir)` that returns a DataFrame. Jobs that write tables also take
`warehouse_dir`; without it, tables are kept in the shared scratch directory for the application's lifetime.
The `sql` directory next to each job holds the reference SQL query that the tests compare its result with.
"""
