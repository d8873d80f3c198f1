"""Filter and annotate documents of any schema, avoiding a shuffle of their text where possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from cellarbook.operators.joins import broadcast_if_small

# Composite key that identifies a document even if its id is null or shared by several texts.
DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")


def text_hash() -> Column:
    """Return the ``text_hash`` column of :data:`DOCUMENT_KEY_COLUMNS`."""
    return xxhash64("text").alias("text_hash")


def semi_join_documents(documents: DataFrame, document_keys: DataFrame) -> DataFrame:
    """Return the documents that match ``document_keys`` on ``doc_id`` and, if it has that column, ``text_hash``."""
    return _filter_by_join(documents, document_keys, "left_semi")


def anti_join_documents(documents: DataFrame, document_keys: DataFrame) -> DataFrame:
    """Return the documents that :func:`semi_join_documents` filters out."""
    return _filter_by_join(documents, document_keys, "left_anti")


def pack_row(
    documents: DataFrame, *columns: Column | str, carry: Sequence[str] = ("*",)
) -> DataFrame:
    """Pack the ``carry`` columns into a ``row`` struct to avoid name collisions, and select ``columns`` next to it."""
    return documents.select(struct(*carry).alias("row"), *columns)


def unpack_row(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the struct from :func:`pack_row` and add ``extra_columns``, replacing fields of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(columns | {name: col(name) for name in extra_columns}).values()
    )


def _filter_by_join(
    documents: DataFrame, document_keys: DataFrame, how: str
) -> DataFrame:
    """Filter with a null-safe join. Broadcast the keys if their measured size allows; otherwise shuffle both sides."""
    key_exprs = {"doc_id": col("doc_id"), "text_hash": text_hash()}
    prefix = "_" * max(map(len, documents.columns))
    join_keys = [name for name in DOCUMENT_KEY_COLUMNS if name in document_keys.columns]
    lookup = broadcast_if_small(
        document_keys.select(*(col(name).alias(prefix + name) for name in join_keys))
    )
    return documents.join(
        lookup,
        [key_exprs[name].eqNullSafe(col(prefix + name)) for name in join_keys],
        how,
    )
