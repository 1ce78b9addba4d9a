"""Reading Spark ML vectors as plain columns without Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sparse_entries(vec: Column) -> Column:
    """The non-zero entries of a sparse ML vector as array<struct<index:int, value:double>>.

    Reads the fields that the vector is stored in, so that a wide vector is never densified.
    """
    fields = F.unwrap_udt(vec)
    return F.arrays_zip(fields["indices"].alias("index"), fields["values"].alias("value"))
