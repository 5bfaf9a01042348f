"""varda: data-engineering jobs on Spark.

Cleaning and keyed loading of sensor drops, layered earthquake marts, nested shop
documents (queries, updates, validation, text search), patient cohorts and slices,
a weather conversion stream and a logistic-regression training job. Every job is a
function over Spark DataFrames; writes go to Parquet tables under a storage root.
"""

import sys

from pyspark import cloudpickle

# Python workers may not have this package installed: functions of the package that
# run inside tasks are shipped with the task instead of imported by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from varda.session import build_session, run_directory, storage_root

__all__ = ["build_session", "run_directory", "storage_root"]
