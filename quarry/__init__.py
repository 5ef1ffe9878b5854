"""quarry: analytics on Spark DataFrames.

Reports for a film-rental store, a dormitory load, app-store reviews and a census
survey, plus the reusable operators they are made of (tie-aware rankings, exact and
approximate percentiles, positional sequence analysis, vector operations,
validated repeatable loads) and the sources and sinks they read and write.

Every public function takes and returns DataFrames and performs no action unless it
is a sink, a load or a check, so callers compose them into one Catalyst plan.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run on executors are sent with their code, so this package need only be
# installed where the driver runs.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
