"""Training-data operators: clean, deduplicate, scan, mix, format and pack text corpora.

Functions that run inside Python tasks travel with the job, so executors need
the public libraries these modules import but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
