"""Text normalisation for grouping spellings of the same place name."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACES = re.compile(r"\s+")


def city_key_of(text: str | None) -> str | None:
    """Canonical decomposition, combining marks dropped, lower case, spaces squeezed."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return _SPACES.sub(" ", bare.lower().strip())


@F.pandas_udf(T.StringType())
def city_key(names: pd.Series) -> pd.Series:
    """Vectorised ``city_key_of`` (Arrow batches).  Spark has no Unicode
    decomposition function, so this one step runs in Python; callers apply
    it to distinct spellings only, never to every row."""
    return names.map(city_key_of, na_action="ignore")
