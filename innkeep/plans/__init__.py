"""Runnable jobs: each takes ``(spark, data_dir)``, loads the tables it needs
from ``data_dir`` and returns its result DataFrame.  Jobs that change tables
also write the changed tables, the audit rows and the outcomes to a new
snapshot folder before returning the outcomes."""
