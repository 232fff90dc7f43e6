"""Input table definitions for the corpus jobs."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from spendlab.sources.tables import InputTable


def _define_table(name: str, **columns: type[DataType]) -> InputTable:
    return InputTable(
        name, StructType([StructField(c, dtype()) for c, dtype in columns.items()])
    )


DOCUMENTS = _define_table(
    "documents",
    doc_id=LongType,
    text=StringType,
    lang=StringType,
    source=StringType,
    n_chars=LongType,
)
LABELS = _define_table("labels", doc_id=LongType, quality=IntegerType)
PAGES = _define_table("pages", page_id=LongType, url=StringType)
CONVERSATIONS = _define_table(
    "conversations", conv_id=LongType, turn=LongType, role=StringType, text=StringType
)
