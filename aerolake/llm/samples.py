"""Bounded, repeatable samples of labelled rows for fitting models."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 1 << 30


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> pa.Table:
    """``text`` and ``label`` of a :func:`class_sample` of ``labels``.

    Labels are sampled before they meet the documents, so only the few rows
    chosen are sent around and no text is shuffled.
    """
    chosen = class_sample(labels.select("doc_id", label), label, per_class, "doc_id")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", label).toArrow()


def texts_by_language(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> pa.Table:
    """``text``, ``label`` and ``lang`` of about ``per_class`` labelled rows of each class.

    Languages share a class evenly: a rare one gives all its rows before a
    common one gives more. Rows without a language, and all rows where
    ``docs`` has no ``lang``, count as one language named by the empty string.
    Only ids and languages are shuffled to choose them, no texts.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")
    known = labels.where(F.col(label).isNotNull()).select("doc_id", label)
    known = (known.join(docs.select("doc_id", lang.alias("lang")), "doc_id")
             .groupBy("doc_id", label).agg(F.min("lang").alias("lang")))
    counts = known.groupBy(label, "lang").count().toPandas()
    limits = {value: even_limit(rows["count"].tolist(), per_class) for value, rows in counts.groupby(label)}
    shares = [(value, lang, int(SHARES * min(1.0, limits[value] / count)))
              for value, lang, count in counts.itertuples(index=False)]
    spark = docs.sparkSession
    kind = known.schema[label].dataType.simpleString()
    table = spark.createDataFrame(shares, f"{label} {kind}, lang string, _share long")
    chosen = (known.join(F.broadcast(table), [label, "lang"])
              .where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(SHARES)) < F.col("_share")).drop("_share"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", label, "lang").toArrow()


def even_limit(counts: list[int], total: int) -> float:
    """The most that each group may give so that all together give ``total``, or everything."""
    left = float(total)
    for i, count in enumerate(sorted(counts)):
        limit = left / (len(counts) - i)
        if count > limit:
            return limit
        left -= count
    return float(max(counts, default=0))


def class_sample(rows: DataFrame, label: str, per_class: int, *content: str) -> DataFrame:
    """About ``per_class`` rows of each value of ``label``, or all of a rarer one.

    Rows are chosen by a hash of the columns ``content``, so the sample does
    not depend on the order or the partitioning of the input. Rows equal in all
    of them go together. Rows without a label are left out.
    """
    known = rows.where(F.col(label).isNotNull())
    counts = known.groupBy(label).count().collect()
    if not counts:
        return known
    share = F.lit(None)
    for value, count in counts:
        share = F.when(F.col(label) == value, int(SHARES * min(1.0, per_class / count))).otherwise(share)
    return known.where(F.pmod(F.xxhash64(*content, F.lit(1)), F.lit(SHARES)) < share)
