"""Learned models over sessions: conversion scoring, uplift of ads, and behaviour clusters.

All train with Spark ML on one row per session, so training data is
partitioned like any other table and fitted with distributed iterations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, Interaction, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.operators.sessions import session_facts_detail
from sessionlens.schemas import FEATURES

_MEANS = [f"x{i}" for i in range(1, len(FEATURES) + 1)]
_CATEGORIES = ["ad", "gr", "site_id", "browser"]


def _sums() -> list[Column]:
    return [F.sum(f).alias(f"s{i}") for i, f in enumerate(FEATURES, 1)]


def _means(rows: str) -> list[Column]:
    return [F.try_divide(f"s{i}", rows).alias(m) for i, m in enumerate(_MEANS, 1)]


def session_inputs(sessions: DataFrame, features: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per session: mean of each feature over its rows (NULL without
    feature rows), dimensions, start time and label. Reads each table once."""
    return session_facts_detail(sessions, features, orders, _sums()).select(
        "ssid", "start_s", *_CATEGORIES, *_means("n_features"), F.col("converted").cast("double").alias("label")
    )


def session_means(sessions: DataFrame, features: DataFrame) -> DataFrame:
    """The site and the mean of each feature of every session that has feature rows."""
    sums = features.groupBy("ssid").agg(F.min("site_id").alias("site_id"), F.count("*").alias("rows"), *_sums())
    known = sessions.select("ssid").distinct()
    return sums.join(known, "ssid", "left_semi").select("ssid", "site_id", *_means("rows"))


def _design(categories: list[str]) -> list:
    """Stages turning feature means and categories into one vector: missing
    means become 0 with a has-features flag; categories are one-hot coded,
    unseen values kept in their own slot."""
    index = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in categories
    ]
    onehot = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in categories],
        outputCols=[f"{c}_vec" for c in categories],
        handleInvalid="keep",
    )
    assemble = VectorAssembler(
        inputCols=[*[f"{m}_f" for m in _MEANS], "has_features", *[f"{c}_vec" for c in categories]],
        outputCol="raw",
    )
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True)
    return [*index, onehot, assemble, scale]


def _filled(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            **{f"{m}_f": F.coalesce(F.col(m), F.lit(0.0)) for m in _MEANS},
            "has_features": F.col("x1").isNotNull().cast("double"),
            "ad": F.col("ad").cast("string"),
            "gr": F.col("gr").cast("string"),
            "site_id": F.col("site_id").cast("string"),
        }
    )


def conversion_scores(inputs: DataFrame, cutoff_s: int, reg: float = 0.01) -> DataFrame:
    """Fit a logistic regression on sessions starting before ``cutoff_s`` and
    return (ssid, p) for every session starting at or after it."""
    data = _filled(inputs)
    train = data.filter(F.col("start_s") < cutoff_s)
    score = data.filter(F.col("start_s") >= cutoff_s)
    model = Pipeline(
        stages=[
            *_design(_CATEGORIES),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
        ]
    ).fit(train)
    return model.transform(score).select(
        "ssid", vector_to_array("probability")[1].alias("p")
    )


NO_AD = -1
ADS = (NO_AD, 1, 2, 3)


def ad_uplift(inputs: DataFrame, cutoff_s: int, ads: tuple[int, ...] = ADS, reg: float = 0.001) -> DataFrame:
    """For every session starting at or after ``cutoff_s``: its chance to convert under
    each of ``ads`` (``p_none`` for no ad, else ``p_<ad>``), the ad with the highest one
    (ties: the lowest code), and that chance minus ``p_none``.

    One logistic regression learns from the earlier sessions that had one of the ads. Feature
    means, site and browser each have a weight of their own under every ad, so the best ad
    can differ between sessions. Missing feature means count as the average session's."""
    data = inputs.select("ssid", "start_s", "label", "ad", *_MEANS, *(F.col(c).cast("string").alias(c) for c in ("site_id", "browser")))
    shown = [f"shown_{i}" for i in range(len(ads))]
    train = data.where((F.col("start_s") < cutoff_s) & F.col("ad").isin(*ads))
    train = train.withColumns({s: (F.col("ad") == ad).cast("double") for s, ad in zip(shown, ads)})
    traits = ["site_id", "browser"]
    described = [
        Imputer(inputCols=_MEANS, outputCols=[f"{m}_f" for m in _MEANS]),
        StringIndexer(inputCols=traits, outputCols=[f"{t}_idx" for t in traits], handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=[f"{t}_idx" for t in traits], outputCols=[f"{t}_vec" for t in traits]),
        VectorAssembler(inputCols=[f"{m}_f" for m in _MEANS], outputCol="means"),
        StandardScaler(inputCol="means", outputCol="scaled", withMean=True),
        VectorAssembler(inputCols=["scaled", *(f"{t}_vec" for t in traits)], outputCol="session"),
    ]
    session_model = Pipeline(stages=described).fit(train)
    by_ad = Pipeline(
        stages=[
            VectorAssembler(inputCols=shown, outputCol="ad_vec"),
            Interaction(inputCols=["ad_vec", "session"], outputCol="by_ad"),
            VectorAssembler(inputCols=["ad_vec", "by_ad"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
        ]
    )
    model = by_ad.fit(session_model.transform(train))

    scored = session_model.transform(data.where(F.col("start_s") >= cutoff_s)).select("ssid", "session")
    names = ["p_none" if ad == NO_AD else f"p_{ad}" for ad in ads]
    for column, name in zip(shown, names):
        under = model.transform(scored.withColumns({s: F.lit(float(s == column)) for s in shown}))
        scored = under.select(*scored.columns, vector_to_array("probability")[1].alias(name))
    best = F.greatest(*names)
    first = F.coalesce(*(F.when(F.col(name) == best, F.lit(ad)) for ad, name in sorted(zip(ads, names))))
    return scored.select("ssid", *names, first.alias("best_ad"), (best - F.col("p_none")).alias("uplift"))


def behaviour_clusters(inputs: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster sessions that have feature rows by their standardized feature
    means with k-means, iterating until the centres move less than the
    tolerance. Returns each session's cluster and its feature means."""
    data = inputs.filter(F.col("x1").isNotNull())
    assemble = VectorAssembler(inputCols=_MEANS, outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assemble, scale, kmeans]).fit(data)
    return model.transform(data).select("ssid", "site_id", F.col("cluster").cast("int"), *_MEANS)
