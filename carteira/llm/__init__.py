"""Operations that prepare text corpora for training language models, as Spark jobs.

Functions of this package that run inside tasks travel with the job, so the executors'
Python needs the libraries they use but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
