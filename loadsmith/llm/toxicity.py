"""Toxicity score from character n-grams.

A linear classifier on the presence of hashed character n-grams.  Each feature
is scaled by its naive Bayes log-count ratio between toxic and other training
texts before a sparse logistic regression is fitted, so that n-grams typical of
one class weigh in early and neutral ones drop out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.llm.words import few_texts, forget_kept
from loadsmith.sources.tables import table_path

ORDERS = (3, 4, 5)
BUCKET_BITS = 20
#: Most labelled rows that the classifier is fitted on, taken in order of a hash of the id.
TRAINING_ROWS = 10_000
#: Training texts that must hold an n-gram for it to count as a feature.
LEAST_TEXTS = 5
#: N-grams whose log-count ratio is nearer to 0 say nothing and are left out.
LEAST_RATIO = 1.0
PENALTY = 0.0005
CHUNK_CHARS = 2_000_000


def ngram_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Hash buckets of all character n-grams of a lower-cased text, in chunks of bounded size."""
    text = (text or "").lower()
    reach = max(ORDERS) - 1
    for start in range(0, max(1, len(text) - reach), CHUNK_CHARS):
        part = f" {text} " if len(text) <= CHUNK_CHARS else text[start : start + CHUNK_CHARS + reach]
        chars = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        code = chars
        for n in range(2, min(max(ORDERS), len(chars)) + 1):
            code = code[:-1] * np.uint32(0x01000193) + chars[n - 1 :]
            if n in ORDERS:
                yield (code * np.uint32(0x9E3779B1 + 2 * n)) >> np.uint32(32 - BUCKET_BITS)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _features(texts: pd.Series) -> pd.Series:
    forget_kept()
    return texts.map(lambda t: np.unique(np.concatenate([np.zeros(0, np.uint32), *ngram_buckets(t)])).astype(np.int32))


def held_out(doc_id) -> F.Column:
    """True for the fifth of the rows that never takes part in training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit_weights(labelled: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Weight of every n-gram bucket and the intercept, from ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    At most ``rows`` labelled rows are used.  Without both classes the weights are 0
    and the intercept gives the smoothed share of toxic rows.
    """
    spark = labelled.sparkSession
    sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = sample.repartition(2 * spark.sparkContext.defaultParallelism, "doc_id").select("toxic", _features("text").alias("f")).persist()
    try:
        n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
        weights = np.zeros(1 << BUCKET_BITS, np.float32)
        if not 0 < toxic < n:
            return weights, float(np.log((toxic + 0.5) / (n - toxic + 0.5)) if n else -1.0)
        counts = (
            sample.select("toxic", F.explode("f").alias("bucket")).groupBy("bucket").agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).where(F.col("n") >= LEAST_TEXTS).toPandas()
        )
        in_toxic, in_other = counts.t.to_numpy(float) + 1, (counts.n - counts.t).to_numpy(float) + 1
        ratio = np.log(in_toxic / (toxic + 2)) - np.log(in_other / (n - toxic + 2))
        telling = np.abs(ratio) >= LEAST_RATIO
        buckets, ratio = counts.bucket.to_numpy()[telling], ratio[telling]
        column = np.full(1 << BUCKET_BITS, -1, np.int32)
        column[buckets] = np.arange(len(buckets))

        @F.udf(VectorUDT())
        def scaled(found):
            columns = np.sort(column[np.array(found, np.int64)])
            columns = columns[columns >= 0]
            return Vectors.sparse(len(ratio), columns, ratio[columns])

        model = LogisticRegression(labelCol="toxic", featuresCol="x", elasticNetParam=1.0, regParam=PENALTY, maxIter=50, standardization=False)
        fitted = model.fit(sample.select("toxic", scaled("f").alias("x")))
        weights[buckets] = fitted.coefficients.toArray() * ratio
        return weights, fitted.intercept
    finally:
        sample.unpersist()


def score_toxicity(docs: DataFrame, weights: np.ndarray, intercept: float, name: str = "score") -> DataFrame:
    """``docs`` with the score from 0 to 1 of each whole text as column ``name``; null texts count as empty."""
    docs = docs.drop(name)
    used = np.flatnonzero(weights)
    values, flags = weights[used], weights != 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_texts(batches):
            sums = []
            for text in batch.column("text").to_pylist():
                found = [used[:0], *(b[flags[b]] for b in ngram_buckets(text))]
                sums.append(intercept + values[np.searchsorted(used, np.unique(np.concatenate(found)))].sum())
            score = 1 / (1 + np.exp(-np.clip(np.array(sums, float), -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fit on the labelled rows of ``docs`` that are not held out.

    Label rows with a null are ignored; repeated ids count once, as toxic if any says so.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    training = labels.where(~held_out("doc_id")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    return fit_weights(docs.select("doc_id", "text").join(F.broadcast(training), "doc_id"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score 0.5 or more."""
    return score_toxicity(docs, *fit_on_labels(docs, labels), "__toxicity").where("__toxicity < 0.5").select(*docs.columns)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document by a classifier trained on the labelled ones.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other
    columns are ignored.  Result: ``doc_id``, ``held_out`` (its label was never used),
    ``score`` and ``predicted`` (1 from a score of 0.5).
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = score_toxicity(docs, *fit_on_labels(docs, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from ``labels``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return toxicity_scores(docs, spark.read.parquet(table_path(data_dir, "labels")))
