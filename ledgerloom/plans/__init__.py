"""Jobs over the retail tables: the warehouse load, star reports, flat-file jobs and checks.

Every job that reads the source tables is exposed as a function of ``(spark, source_dir)``
returning a DataFrame; the DataFrame-level building blocks next to them take and return
DataFrames so they compose with other inputs.
"""

from datetime import datetime

# Load time stamped on a run when the caller gives none. Callers running a real load pass
# their own; a fixed default keeps reruns of a job byte-for-byte identical.
DEFAULT_RUN_TS = datetime(2026, 3, 1, 2, 0, 0)
