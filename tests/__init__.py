import sys

from pyspark import cloudpickle

# Pickle test models by value so Python workers can load them regardless of the working directory.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
