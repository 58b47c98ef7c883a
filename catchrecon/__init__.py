"""Catch-estimate reconciliation on Spark.

Two independent estimates of commercial salmon catch are built from the fishery
operations tables and compared:

* the managers' in-season estimate (effort and total-catch records), and
* the fisher-reported estimate (logbook and phone-in catch reports).

Every job is a DataFrame plan: sources are read with fixed schemas, joins and
aggregations run on the cluster, and only stratum-sized results are ever sorted
or written as single files.
"""

from catchrecon.params import ReportParams

__all__ = ["ReportParams"]
