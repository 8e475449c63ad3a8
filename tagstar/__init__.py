"""tagstar: a Spark-native star-schema engine for question-and-tag data.

The package turns a question snapshot and its question-tag pairs into a date
dimension, a tag dimension, a question fact and a question-tag bridge, checks
them, publishes them, keeps them current from daily change extracts and
reports on them.  Every operator takes and returns Spark DataFrames; nothing
collects table data to the driver.

Subpackages:

* ``functions``  -- column expressions: row fingerprints, calendar parts,
  question status, lenient text parsing.
* ``sources``    -- readers and writers: tables, zipped CSV archives, CSV,
  the raw question feed, the lake and the warehouse.
* ``operators``  -- DataFrame -> DataFrame building blocks: dense keys,
  dimensions, facts, checks, profiles, reports, tag analytics, history.
* ``plans``      -- whole pipelines: the daily full reload and the
  incremental load.
* ``streaming``  -- Structured Streaming forms of the feed and archive jobs.
* ``jobs``       -- ready-made jobs that read a folder of source tables.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions of this package that run on executors (pandas UDFs,
# mapInPandas steps) are shipped by value, so executors need no install of
# the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
