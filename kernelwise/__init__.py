"""kernelwise: density estimation, nearest-neighbour analytics and tabular
classification as Spark DataFrame jobs.

Subpackages
-----------
sources    readers and writers for the raw tables (feature rows, CSV lines,
           drop lists, the experiment run log, snapshots and predictions)
functions  column expressions: vector validity and arithmetic, keyed random
           draws, probability-vector helpers, normal-law functions
operators  the reusable building blocks: Gaussian fits, Parzen densities,
           exact k-nearest-neighbour joins, graph features, scaling and
           projections, sampling and folds, metrics, calibration, blending,
           learners and augmentation
plans      whole jobs that read tables from a folder and return one result
           DataFrame each
streaming  Structured Streaming ingest and scoring jobs
"""

__version__ = "0.1.0"
