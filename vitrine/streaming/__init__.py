"""Structured Streaming forms of the queries: same operators, kept current.

Every sink writes one folder per micro-batch, named by the batch id and
replaced when Spark replays that batch after a restart, so a stop at any
point neither loses nor repeats rows.
"""

from pyspark import cloudpickle

from vitrine.streaming import state_functions

# Ship the worker-side state functions with each task instead of importing them there.
cloudpickle.register_pickle_by_value(state_functions)
