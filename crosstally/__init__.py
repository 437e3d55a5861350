"""Cross-chain bridge transfer analytics on PySpark.

``plans`` and ``streaming`` contain the runnable jobs, ``operators`` the DataFrame transformations
they use, ``sources`` the readers and the warehouse, and ``functions`` the column helpers.
"""

__version__ = "0.1.0"
