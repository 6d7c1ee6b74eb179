"""Text functions: header forms of location names and hosts of web addresses."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NON_ALNUM = re.compile(r"[^a-z0-9]+")


def header_form_text(name: str | None) -> str | None:
    """Header form of a name: lower case, accents dropped, each run of other
    characters than a-z and 0-9 made one underscore, none at either end."""
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFD", name)
    plain = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return _NON_ALNUM.sub("_", plain.lower()).strip("_")


@F.pandas_udf(T.StringType())
def _header_form_udf(names: pd.Series) -> pd.Series:
    return names.map(header_form_text, na_action="ignore")


def header_form(c: Column | str) -> Column:
    """Header form as a column.

    Spark has no built-in accent folding, so this runs an Arrow-batched pandas
    function.  Plans apply it to distinct location names (one value per area),
    never to every daily row.
    """
    return _header_form_udf(F.col(c) if isinstance(c, str) else c)


def url_host(url: Column | str) -> Column:
    """Host of a web address: the text after '://' up to the next '/', '?', '#'
    or ':' (or the end), in lower case; null without '://'."""
    u = F.col(url) if isinstance(url, str) else url
    return F.when(F.instr(u, "://") > 0,
                  F.lower(F.regexp_extract(u, r"(?s)^.*?://([^/?#:]*)", 1)))
