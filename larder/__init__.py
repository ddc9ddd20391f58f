"""Trusted sales, cold-chain and warehouse metrics for a food distributor, built on PySpark.

Each domain package (``sales``, ``coldchain``, ``warehouse``, ``masters``, ``quality``, ``reporting``,
``models``) contains DataFrame transformations and a ``queries`` module that runs them on a data directory.
``plans`` contains the scheduled batch jobs and ``streaming`` contains the streaming jobs.
"""

__version__ = "0.1.0"
