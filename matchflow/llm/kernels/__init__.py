"""Python kernels that the corpus operators run on executors, over batches of bounded size.

They import nothing else from this library and are pickled by value with each task, so executors
do not need the library installed.
"""

from pyspark import cloudpickle

from matchflow.llm.kernels import (
    additive,
    archives,
    draws,
    fingerprints,
    forests,
    text_features,
    word_pieces,
)

for _module in (
    additive,
    archives,
    draws,
    fingerprints,
    forests,
    text_features,
    word_pieces,
):
    cloudpickle.register_pickle_by_value(_module)
