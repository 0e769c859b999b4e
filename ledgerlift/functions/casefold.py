"""Unicode case folding, which Spark's ``lower`` does not do (for example 'ß' -> 'ss')."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# The UDF bodies travel with the plan, so Python workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(StringType())
def _casefold(values: pd.Series) -> pd.Series:
    return values.map(str.casefold, na_action="ignore")


def casefold(value: Column | str) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return _casefold(v)
