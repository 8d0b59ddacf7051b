"""Normal form of country names, for matching variant spellings.

Unicode normalization has no built-in Spark function, so it runs in a vectorized
pandas UDF; callers apply it to distinct names only, never to every row.
"""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def normal_name(name: str | None) -> str | None:
    """NFC, outer white space trimmed, one pair of surrounding double quotes
    removed, trimmed again and lower-cased."""
    if name is None:
        return None
    s = unicodedata.normalize("NFC", name).strip()
    if len(s) >= 2 and s[0] == '"' and s[-1] == '"':
        s = s[1:-1]
    return s.strip().lower()


@pandas_udf(T.StringType())
def _normal_name_udf(names: pd.Series) -> pd.Series:
    return names.map(normal_name, na_action="ignore")


def normal_form(c: Column) -> Column:
    """Column expression for ``normal_name``."""
    return _normal_name_udf(c)

