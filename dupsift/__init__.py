"""dupsift: near-duplicate text detection as Spark DataFrame operators.

Documents become word shingles, MinHash signatures and LSH band keys; shared
bands give candidate pairs, and distributed connected components turn them
into clusters. Everything runs as built-in Spark SQL expressions.
"""

from dupsift.config import JOB, NOTEBOOK, MinHashSettings

__all__ = ["JOB", "NOTEBOOK", "MinHashSettings"]
