"""basketwise: retail recommendations and customer analytics on Spark.

Every operator takes and returns Spark DataFrames. The package is split into

* ``sources``   -- declared-schema readers, CSV export and the model store;
* ``functions`` -- column helpers, exact distributed quantiles, histograms, ranking;
* ``operators`` -- purchases, ratings, text, factorisation, similarity search,
  recommenders and profiling;
* ``plans``     -- end-to-end jobs (training, cleaning, serving, evaluation);
* ``streaming`` -- incremental versions of the purchase aggregates.
"""

import sys

from pyspark import cloudpickle

DEFAULT_AS_OF = "2025-01-01"

# Python kernels (Arrow-batched scoring functions) are shipped to executors by value, so a
# cluster runs them without the package being installed on every node.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
