"""Unicode-aware text normalisation.

Spark SQL has no Unicode normalisation function, so these are Arrow-batched
pandas UDFs; each is a one-line call into the standard library per value."""

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbuslake.functions.shipping import ship_by_value

_SPACE_RUN = re.compile(r"\s+")


def sender_key_value(s: str | None) -> str | None:
    """NFC form, surrounding white space trimmed, inner runs collapsed, lower case."""
    if s is None:
        return None
    return _SPACE_RUN.sub(" ", unicodedata.normalize("NFC", s)).strip().lower()


def fold_accents_value(s: str | None) -> str | None:
    """Canonical decomposition with combining marks removed, then lower case."""
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


@F.pandas_udf(T.StringType())
def sender_key(s: pd.Series) -> pd.Series:
    return s.map(sender_key_value, na_action="ignore")


@F.pandas_udf(T.StringType())
def fold_accents(s: pd.Series) -> pd.Series:
    return s.map(fold_accents_value, na_action="ignore")


ship_by_value(__name__)
