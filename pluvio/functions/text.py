"""Vectorised (Arrow batch) text helpers that Spark SQL has no built-in for.

These run on executors over Arrow batches. The module is pickled by value,
so executors need only pandas, not this package.
"""

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _canonical(text):
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).strip().upper()


def _canonical_batch(texts: pd.Series) -> pd.Series:
    """Unicode compatibility form (NFKC), surrounding white space trimmed, upper case."""
    return texts.map(_canonical)


# Non-deterministic for the optimiser: it is evaluated where it is written
# (on de-duplicated texts), never pushed below an aggregation onto raw rows.
canonical_station = F.pandas_udf(_canonical_batch, T.StringType()).asNondeterministic()


cloudpickle.register_pickle_by_value(sys.modules[__name__])
