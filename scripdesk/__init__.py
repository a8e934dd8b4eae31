"""PySpark back-office data jobs for a share registrar.

``functions`` builds column expressions, ``operators`` and ``models`` provide DataFrame transformations,
``sources`` reads and publishes tables, and ``plans`` and ``streaming`` contain the runnable jobs.
"""

__version__ = "0.1.0"
