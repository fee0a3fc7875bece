"""tunedata: Spark jobs for the data work around fine-tuning a small chat model.

The package prepares instruction data (read, cap, split, template, tokenize,
pad, label), routes prompts to decoding presets, sends chat requests in
batches, and audits replies for truncation and quality. Every job is a
DataFrame plan, so it runs unchanged from a laptop to a large cluster.

Subpackages:

* ``functions`` - ``Column -> Column`` expressions (rules, templates, routing).
* ``operators`` - ``DataFrame -> DataFrame`` steps (split, dedupe, encode, ...).
* ``sources``   - readers and writers (tables, JSON instruction files, datasets).
* ``plans``     - complete jobs over a folder of tables.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions and classes of this package that run inside Python workers
# (tokenizers, chat transports) are shipped by value with each task, so
# executors do not need the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
