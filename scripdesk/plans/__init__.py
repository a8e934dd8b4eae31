"""The batch jobs. Each takes a session and the location of its input tables, and returns its result.

A job that publishes tables or reports also takes ``output``, the root of its ``Store``; without one it publishes
to a new scratch folder. Beside each module, ``<module>_sql`` states the same results in DuckDB SQL for the tests.
"""
