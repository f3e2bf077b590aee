"""stayflow: hospital-stay analytics on Spark.

Raw admission, diagnosis, procedure, lab and chart-event tables become
per-stay features; boosted-tree models predict length of stay and 30-day
readmission; scored stays feed accuracy, cost, bed-occupancy and
capacity-alert reports.  Everything is expressed with DataFrames, MLlib
and Structured Streaming so that Catalyst plans the work.
"""

__version__ = "0.1.0"
