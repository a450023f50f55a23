"""Access to columns that may be missing from the input schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, StructType


def optional_field(df: DataFrame, path: str, data_type: DataType | str) -> Column:
    """Return the column or nested field at the dotted ``path`` cast to ``data_type``, or a typed null if missing."""
    current_type = df.schema
    for name in path.split("."):
        if not isinstance(current_type, StructType) or name not in current_type.names:
            return lit(None).cast(data_type)
        current_type = current_type[name].dataType
    return col(path).cast(data_type)
