"""Name folding for fuzzy name diagnostics.

Spark has no built-in Unicode normalization or full case folding, so this
is a vectorized (Arrow-batched) pandas UDF. It is only ever applied to the
distinct names of a feed, never to every row.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so the UDF runs
# even where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_text(value: str | None) -> str | None:
    """Trim white space at both ends, NFC-normalize and fully case-fold."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", value.strip()).casefold())


@F.pandas_udf(T.StringType())
def _fold_names(values: pd.Series) -> pd.Series:
    return values.map(fold_text, na_action="ignore")


def folded(name: Column) -> Column:
    """The folded form of a name column (see :func:`fold_text`)."""
    return _fold_names(name)
