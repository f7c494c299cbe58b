"""Column-level data profiling for any table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
)

from gaugeyard.functions.columns import make_struct


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's name, data type, row count, null count and exact distinct count."""
    renamed = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    profiles = (
        make_struct(
            column_name=lit(name),
            data_type=lit(data_type),
            n_rows=count("*"),
            n_null=count_if(isnull(col_alias)),
            n_distinct=count_distinct(col_alias),
        )
        for col_alias, (name, data_type) in zip(renamed.columns, df.dtypes, strict=True)
    )
    return renamed.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
