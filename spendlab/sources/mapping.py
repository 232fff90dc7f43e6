"""Column mapping for extracts whose column names differ from the published schema."""

from collections.abc import Mapping
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from spendlab.columns import OPTIONAL_COLUMN_ALIASES, PAYMENT_COLUMNS, COLUMN_ALIASES
from spendlab.sources.schemas import PAYMENT_SCHEMA, conform


class MappedPath(str):
    """A data directory or table path with a column mapping. Any job accepts it as ``data_dir``."""

    columns: Mapping[str, str]

    def __new__(cls, path: str, columns: Mapping[str, str]) -> Self:
        instance = super().__new__(cls, path)
        instance.columns = (
            {**path.columns, **columns} if isinstance(path, cls) else columns
        )
        return instance


def map_columns(source_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Validate a source and map it to the published extract's seven columns.

    ``columns`` maps column aliases to source column names where those differ from the defaults.
    The servicing provider is null unless it is mapped.
    """
    aliases = COLUMN_ALIASES | OPTIONAL_COLUMN_ALIASES
    if unknown_aliases := set(columns) - set(aliases):
        raise ValueError(f"unknown working names: {sorted(unknown_aliases)}")
    source_names = {
        aliases[alias]: name for alias, name in {**COLUMN_ALIASES, **columns}.items()
    }
    fields = [
        StructField(source_names[name], PAYMENT_SCHEMA[name].dataType)
        for name in source_names
    ]
    missing_cols = {
        name: lit(None).cast("string")
        for name in PAYMENT_COLUMNS
        if name not in source_names
    }
    renamed_df = conform(source_df, StructType(fields)).toDF(*source_names)
    return renamed_df.withColumns(missing_cols).select(*PAYMENT_COLUMNS)
