"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def referer_host(referer: Column) -> Column:
    """Host of a referring URL, lower-cased.

    The text after the first ``://`` up to the first ``/``, ``?`` or the end; a value
    without ``://`` is used whole; a NULL referer means the visit came direct.
    """
    host = F.regexp_extract(referer, r"^.*?://([^/?]*)", 1)
    return (
        F.when(referer.isNull(), F.lit("direct"))
        .when(referer.contains("://"), F.lower(host))
        .otherwise(F.lower(referer))
    )
