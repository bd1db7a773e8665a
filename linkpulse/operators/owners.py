"""Owner names that differ only by case, surrounding white space or Unicode form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_owner(text: str) -> str:
    """NFC form, surrounding white space removed, then Unicode default lower case."""
    return unicodedata.normalize("NFC", text).strip().lower()


def _normalizer():
    # Built per call and referring only to the standard library, so the
    # function ships to Python workers by value.
    @F.pandas_udf(T.StringType())
    def normalized(texts: pd.Series) -> pd.Series:
        import unicodedata as ud

        spellings = {t: ud.normalize("NFC", t).strip().lower() for t in texts.unique()}
        return texts.map(lambda t: spellings[t])

    return normalized


def normalized_owner(col: str) -> Column:
    """The owner's name in its normalized form; null stays null."""
    return F.when(F.col(col).isNotNull(), _normalizer()(F.coalesce(F.col(col), F.lit(""))))


def spelling_variants(*owner_columns: DataFrame) -> DataFrame:
    """Normalized owner names with two or more distinct spellings.

    Each input is a one-column frame of owner texts.  Texts are counted per
    exact spelling first (a partial aggregate), so the normalization runs
    once per distinct spelling instead of once per row; Spark has no built-in
    Unicode normalization, hence the vectorized Python step.
    """
    texts = None
    for df in owner_columns:
        one = df.toDF("text").where(F.col("text").isNotNull())
        texts = one if texts is None else texts.unionByName(one)
    per_spelling = texts.groupBy("text").agg(F.count(F.lit(1)).alias("n"))
    normalized = per_spelling.withColumn("normalized", _normalizer()("text"))
    grouped = normalized.groupBy("normalized").agg(
        F.array_sort(F.collect_list("text")).alias("spellings"),
        F.sum("n").cast("long").alias("n_rows"),
    )
    return grouped.where(F.size("spellings") >= 2)
