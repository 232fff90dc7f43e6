"""Code indexing and feature scaling for encoding payments as feature vectors.

The dictionary and per-code scales are DataFrames rather than in-memory objects, so code cardinality
is not limited. A vector has the numeric features first, then one indicator per known code, then one
for unknown codes.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    get,
    isnull,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
)

from spendlab.columns import CODE, CODE_INDEX, NUMERIC_FEATURES
from spendlab.functions.amounts import safe_ratio
from spendlab.functions.metrics import varies
from spendlab.functions.vectors import assemble_features, one_hot, vector_entries
from spendlab.operators.features import usable_features
from spendlab.operators.joins import lookup_join, measure
from spendlab.operators.ranking import with_position
from spendlab.sources import files
from spendlab.sources.parquet import materialize_parquet
from spendlab.sources.tables import inline_table
from spendlab.sources.workspace import materialize

UNKNOWN_CODE = "code_unknown"

_SCALES_FILE = "_scales.json"


def indicator_name(code: Column) -> Column:
    """Return the feature name of a code's one-hot indicator."""
    return coalesce(concat(lit("code:"), code), lit(UNKNOWN_CODE))


@dataclass(frozen=True)
class CodeDictionary:
    """Indexes the K known codes from 0 by descending frequency, breaking ties by code point.

    ``table`` has ``code_index``, the code and ``num_records``. Its last row, with a null code and
    index K, represents null and unseen codes. ``size`` is the table's estimated size in bytes,
    which is also an upper bound for the narrower per-code lookups derived from it.
    """

    table: DataFrame
    num_codes: int
    size: int

    @classmethod
    def of(cls, table: DataFrame) -> Self:
        """Wrap a stored or materialized dictionary table."""
        num_rows, size_bytes = measure(table)
        return cls(table, num_rows - 1, size_bytes)

    @classmethod
    def fit(cls, rows: DataFrame) -> Self:
        """Build a dictionary from all the codes in ``rows``."""
        unknown_row = rows.sparkSession.range(1, numPartitions=1).select(
            lit(None), lit(0)
        )
        occurrences = rows.select(CODE, lit(1).alias("record")).union(unknown_row)
        counts = occurrences.groupBy(CODE).agg(F.sum("record").alias("num_records"))
        ranked = with_position(counts, [isnull(CODE), desc("num_records"), CODE])
        index = (col("position") - 1).cast("int").alias(CODE_INDEX)
        return cls.of(ranked.select(index, *counts.columns))

    def index(self, rows: DataFrame) -> DataFrame:
        """Add each row's ``code_index``."""
        joined = lookup_join(
            rows, self.table.select(CODE, CODE_INDEX), [CODE], "left", self.size
        )
        return joined.withColumn(CODE_INDEX, coalesce(CODE_INDEX, lit(self.num_codes)))

    def is_known(self) -> Column:
        """Check whether an indexed row's code is in the dictionary."""
        return col(CODE_INDEX) < self.num_codes

    def indicator(self, value: Column | float = 1.0) -> Column:
        """Build an indexed row's one-hot vector, of length K + 1."""
        return one_hot(col(CODE_INDEX), self.num_codes + 1, value)

    def slots(self, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
        """List every ``slot`` of the vector with its ``feature`` name and dictionary columns."""
        numeric_slots = inline_table(
            self.table.sparkSession, enumerate(features), "slot int, feature string"
        )
        indicator_slots = self.table.withColumns(
            {
                "slot": col(CODE_INDEX) + len(features),
                "feature": indicator_name(col(CODE)),
            }
        )
        return numeric_slots.unionByName(indicator_slots, allowMissingColumns=True)


@dataclass(frozen=True)
class Encoder:
    """A code dictionary together with the sample standard deviation of every slot.

    The dictionary's table has each indicator's ``stddev``; ``numeric_scales`` has the rest.
    """

    dictionary: CodeDictionary
    numeric_scales: dict[str, float | None]

    @classmethod
    def fit(cls, payments: DataFrame) -> Self:
        """Fit the code dictionary on all payments and the scales on the valid ones."""
        dictionary = CodeDictionary.fit(payments)
        return cls.fit_scales(dictionary, dictionary.index(usable_features(payments)))

    @classmethod
    def fit_scales(
        cls,
        dictionary: CodeDictionary,
        indexed: DataFrame,
        features: Sequence[str] = NUMERIC_FEATURES,
    ) -> Self:
        """Compute standard deviations over valid rows already indexed by the dictionary."""
        stddevs = array(*(stddev_samp(n) * varies(n).cast("int") for n in features))
        code_stats = materialize(
            indexed.rollup(CODE_INDEX).agg(
                count("*").alias("ones"), stddevs.alias("scales")
            )
        )
        overall = code_stats.filter(isnull(CODE_INDEX)).first()
        total, scales = (
            (overall.ones, overall.scales) if overall else (0, [None] * len(features))
        )

        # A binary indicator's standard deviation can be derived from its count of ones.
        num_ones = coalesce("ones", lit(0.0))
        stddev = sqrt(
            try_divide(num_ones * (total - num_ones), lit(total * (total - 1.0)))
        )
        table = dictionary.table.join(code_stats, CODE_INDEX, "left").select(
            *dictionary.table.columns, stddev.alias("stddev")
        )
        return cls(
            replace(dictionary, table=materialize(table)), dict(zip(features, scales))
        )

    def slots(self) -> DataFrame:
        """List every ``slot`` with its ``feature`` name, ``code_index`` and ``stddev``."""
        numeric_stddev = get(lit(list(self.numeric_scales.values())), "slot")
        return self.dictionary.slots(tuple(self.numeric_scales)).select(
            "slot",
            "feature",
            CODE_INDEX,
            coalesce("stddev", numeric_stddev).alias("stddev"),
        )

    def scale_features(self, valid_df: DataFrame) -> DataFrame:
        """Add the ``features`` vector, with every slot divided by its standard deviation.

        Slots are not mean-centred, which keeps the vector sparse. Zero-variance slots become 0.
        """
        dictionary = self.dictionary
        scales = dictionary.table.select(CODE_INDEX, "stddev")
        rows = lookup_join(
            dictionary.index(valid_df), scales, [CODE_INDEX], "left", dictionary.size
        )
        vector = assemble_features(
            [
                col(name) / std if std else lit(0.0)
                for name, std in self.numeric_scales.items()
            ],
            dictionary.indicator(safe_ratio(lit(1.0), col("stddev"))),
        )
        return rows.select(*valid_df.columns, vector.alias("features"))

    def feature_slots(self, encoded: DataFrame, id_column: str) -> DataFrame:
        """Explode ``features`` into one row per non-zero slot, with its feature name."""
        entries = encoded.select(id_column, vector_entries(col("features"))).filter(
            "value != 0"
        )
        slot_names = self.slots().select("slot", "feature")
        named_entries = lookup_join(
            entries, slot_names, ["slot"], size=self.dictionary.size
        )
        return named_entries.select(id_column, "slot", "feature", "value")

    def save(self, path: str) -> None:
        """Save the encoder to ``path``, overwriting any existing one."""
        table = materialize_parquet(self.dictionary.table, path)
        files.create_json(
            table.sparkSession, f"{path}/{_SCALES_FILE}", self.numeric_scales
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved encoder from ``path``."""
        scales = files.read_json(spark, f"{path}/{_SCALES_FILE}")
        return cls(CodeDictionary.of(spark.read.parquet(path)), scales)
