"""pointframe: LiDAR point clouds as Spark DataFrames.

A cloud is a DataFrame with one row per point.  ``pointframe.operators``
holds the point operators (box filter, translate, scale, decimate, chunk
previews, split, user array functions, stage lists), ``pointframe.sources``
the table readers and the parallel LAS reader and writer,
``pointframe.functions`` the coordinate reprojection, ``pointframe.plans``
the batch jobs and ``pointframe.streaming`` the streaming jobs.
"""

import sys

from pyspark import cloudpickle

# Functions of this package run inside Spark's Python workers (pandas UDFs,
# grouped functions, Arrow batch functions).  Pickling them by value lets the
# workers run them even where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
