"""Comparison of groups by how their rows spread over the values of attributes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.operators.staging import stage

# Profiles that are compared with as many others in one task.
BLOCK = 1000


def attribute_profiles(df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """(`key`, profile): the share of each group's rows that carry each value of
    each attribute, as a map from `attribute=value` (NULL is a value)."""
    values = F.explode(F.array(*[
        F.concat(F.lit(f"{a}="), F.coalesce(F.concat(F.lit("'"), a, F.lit("'")), F.lit("NULL"))) for a in attributes]))
    counts = df.select(key, values.alias("_value")).groupBy(key, "_value").agg(F.count("*").alias("_n"))
    # Every row counts once for each attribute.
    total = F.aggregate("_all", F.lit(0).cast("bigint"), lambda n, e: n + e["_n"]) / len(attributes)
    return (counts.groupBy(key).agg(F.collect_list(F.struct("_value", "_n")).alias("_all"))
            .select(key, F.map_from_entries(F.transform("_all", lambda e: F.struct(e["_value"], e["_n"] / total)))
                    .alias("profile")))


def nearest_profiles(profiles: DataFrame, key: str, k: int, block: int = BLOCK) -> DataFrame:
    """(`key`, peer, distance, peer_rank): for each group the `k` others with the
    smallest sum of absolute differences of shares, rounded to nine decimals,
    ties to the smaller key.

    All groups are compared, in blocks: a task holds two blocks and passes on
    the `k` nearest of each group."""
    rows = stage(profiles)
    n = max(1, -(-rows.count() // block))
    rows = rows.select(F.col(key).alias("key"), F.map_entries("profile").alias("shares"),
                       F.pmod(F.xxhash64(key), F.lit(n)).cast("int").alias("own"))
    other = F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    both = (rows.withColumn("of", other).withColumn("asks", F.lit(True))
            .unionByName(rows.withColumnRenamed("own", "of").withColumn("own", other).withColumn("asks", F.lit(False))))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("key", ignore_index=True)
        shares = pd.DataFrame([{e["key"]: e["value"] for e in row} for row in pdf["shares"]]).fillna(0).to_numpy(float)
        asks = pdf["asks"].to_numpy(bool)
        a, b, names, peers = shares[asks], shares[~asks], pdf["key"][asks].to_numpy(), pdf["key"][~asks].to_numpy()
        far = np.zeros((len(a), len(b)))
        for one, two in zip(a.T, b.T):
            far += np.abs(one[:, None] - two)
        far = np.where(names[:, None] == peers, np.inf, far.round(9))
        near = np.argsort(far, axis=1, kind="stable")[:, :k]
        found = pd.DataFrame({"key": np.repeat(names, near.shape[1]), "peer": peers[near.ravel()],
                              "distance": np.take_along_axis(far, near, 1).ravel()})
        return found[found["distance"] < np.inf]

    kind = profiles.schema[key].dataType.simpleString()
    found = both.groupBy("own", "of").applyInPandas(compare, f"key {kind}, peer {kind}, distance double")
    best = F.slice(F.sort_array(F.collect_list(F.struct("distance", "peer"))), 1, k)
    return (found.groupBy("key").agg(best.alias("_best"))
            .select(F.col("key").alias(key), F.posexplode("_best").alias("_place", "_peer"))
            .select(key, "_peer.peer", "_peer.distance", (F.col("_place") + 1).alias("peer_rank")))
