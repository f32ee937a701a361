"""Small literal tables built on the JVM side.

Offsets, k lists and other few-row tables are written as literal arrays of
structs, so reading them needs no Python worker and they fold into the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal_frame(spark: SparkSession, rows, schema: str | T.StructType) -> DataFrame:
    """A DataFrame holding ``rows`` (tuples) with ``schema`` (DDL or StructType)."""
    st = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                       for f in st.fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name)
                          for v, f in zip(row, st.fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
