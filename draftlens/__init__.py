"""draftlens: a Spark-native analytics engine for professional match exports.

The library turns the wide match export (one row per game participant, plus
one summary row per team side) into a star schema of four dimensions and six
facts, validates it, and answers draft, synergy, early-game and team-strength
questions over it.  Every function returns a lazy ``DataFrame``; only the
explicit writers (model export, release publishing, merges and streams)
trigger jobs.

Layout:

* ``draftlens.sources``   – readers and writers (Parquet tables, CSV export lines)
* ``draftlens.functions`` – column expressions (dates, patch versions, rates)
* ``draftlens.operators`` – reusable relational building blocks (unpivot,
  weighted pair generation, leaderboards, graph iterations, ratings)
* ``draftlens.plans``     – the model tables and every analysis built on them
* ``draftlens.streaming`` – Structured Streaming jobs over arriving export files
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with each task, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
