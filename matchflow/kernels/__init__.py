"""NumPy and Arrow routines that run inside tasks, on batches of bounded size.

They import nothing else from this library and are sent along with each task, so executors do
not need the library installed.
"""

from pyspark import cloudpickle

from matchflow.kernels import batches, moments

for _module in (
    batches,
    moments,
):
    cloudpickle.register_pickle_by_value(_module)
