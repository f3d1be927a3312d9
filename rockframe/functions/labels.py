"""Fault label handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rockframe.functions.series import ColumnOrName, col

# An optional sign and digits, optionally a point and digits, after the
# surrounding white space is removed.
_INTEGER_LABEL = r"^([+-]?[0-9]+)(\.[0-9]+)?$"


def label_to_class(label: ColumnOrName) -> Column:
    """Raw label -> integer class, or NULL.

    ``'3'``, ``' 3'`` and ``'3.0'`` give 3 (the fraction is dropped toward
    zero); anything else, or a value outside the int range, gives NULL.
    """
    trimmed = F.regexp_replace(col(label), r"^\s+|\s+$", "")
    whole = F.regexp_extract(trimmed, _INTEGER_LABEL, 1)
    return F.when(trimmed.rlike(_INTEGER_LABEL), whole.try_cast("int"))
