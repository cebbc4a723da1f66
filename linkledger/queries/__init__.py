"""Every report, job and analysis as a function of a session and a dataset folder.

Further arguments have defaults. Queries that write do so in a new scratch warehouse inside the cluster's
shared folder and return what they read back, so they never alter the dataset. To write somewhere lasting,
use the command line, or call ``plans`` and ``streaming`` with a warehouse of your own.

Beside each module, ``*_sql.py`` states the same results in plain DuckDB SQL, for the tests to compare with.
"""
