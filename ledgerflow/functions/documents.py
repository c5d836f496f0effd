"""JSON parsing with variants, which distinguish missing keys from nulls and keep decimals exact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerflow.functions.numbers import parse_number
from ledgerflow.operators.columns import with_columns_no_pushdown


def with_parsed_json(
    df: DataFrame, output_col: str, json_col: str, schema: str
) -> DataFrame:
    """Parse ``json_col`` using ``schema`` and add the result as ``output_col``.

    Input that is not exactly one JSON value yields null, as does any part that does not match the
    schema. For duplicate keys the last value wins. Spark only allows this through a config option,
    which this function enables on the DataFrame's session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    # The parser ignores trailing content, so wrap the input in an array with its hash as a sentinel.
    # The sentinel is the second element only if the input is exactly one value.
    sentinel = F.xxhash64(json_col).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), json_col, F.lit(","), sentinel, F.lit("]"))
    )
    is_single_value = F.try_variant_get(output_col, "$[1]", "string") == sentinel
    value = F.when(is_single_value, F.try_variant_get(output_col, "$[0]", schema))
    return with_columns_no_pushdown(
        df.withColumn(output_col, wrapped), **{output_col: value}
    )


def parse_json_number(value: Column | str, decimal_type: DecimalType) -> Column:
    """Parse a JSON number or numeric string. Return 0 if missing, and null if null or invalid."""
    text = F.when(F.isnull(value), "0").otherwise(
        F.try_variant_get(value, "$", "string")
    )
    return parse_number(text, decimal_type)
