"""One spelling for names that people and apps write differently."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this small module with the function instead of requiring the package on every worker.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The characters with Unicode's White_Space property.
WHITE_SPACE = r"\u0009-\u000d\u0020\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RUN = re.compile(f"[{WHITE_SPACE}]+")


def plain_name(name: str) -> str:
    """The name without differences of width, case and white space; accents, words and scripts still count."""
    return _RUN.sub(" ", unicodedata.normalize("NFKC", name).casefold()).strip(" ")


@F.pandas_udf(T.StringType())
def _plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name, na_action="ignore")


def plain_names(name: Column) -> Column:
    """:func:`plain_name` of a column; apply it to distinct names, as Spark has no such normalisation of its own."""
    return _plain_names(name)
