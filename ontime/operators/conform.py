"""Conform a DataFrame from an external source to a target schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns to the names and types in ``schema``, matching names case-insensitively.

    Values that cannot be cast become null. Extra columns pass through, and missing columns are not added.
    """
    fields_by_name = {field.name.lower(): field for field in schema}
    target_fields = [
        fields_by_name.get(field.name.lower(), field) for field in df.schema
    ]
    casts = {
        target.name: _cast_field(source, target)
        for source, target in zip(df.schema, target_fields)
        if source.dataType != target.dataType
    }
    return df.toDF(*(target.name for target in target_fields)).withColumns(casts)


def _cast_field(source: StructField, target: StructField) -> Column:
    value = F.col(target.name)
    if isinstance(source.dataType, StringType) and isinstance(
        target.dataType, IntegralType
    ):
        # Exports often format integers as "812.0", which cannot be cast directly to an integral type.
        value = value.try_cast("decimal(38, 18)")
    return value.try_cast(target.dataType)
