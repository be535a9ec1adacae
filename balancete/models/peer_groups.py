"""Cluster insurers by cost structure for peer comparison."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions.numbers import ratio
from balancete.scratch import materialize

# Two-digit account codes that break down an insurer's costs.
COST_ACCOUNTS = tuple(str(code) for code in range(40, 50))


@dataclass(frozen=True)
class PeerGroups:
    """Each insurer's group and distance (``members``); group sizes and centroids (``groups``)."""

    members: DataFrame
    groups: DataFrame


def cost_profiles(balances: DataFrame) -> DataFrame:
    """Return each insurer's ``profile``: each account's share of its positive cost balances."""
    closing = F.col("vl_saldo_final")
    account = F.col("cd_conta")
    # Round so that identical proportions compare equal regardless of insurer size.
    shares = [
        F.round(
            ratio(F.sum(F.when(account == code, closing).otherwise(0)), F.sum(closing)),
            12,
        )
        for code in COST_ACCOUNTS
    ]
    costs = balances.filter(account.isin(*COST_ACCOUNTS) & (closing > 0))
    return costs.groupBy("reg_ans").agg(F.array(*shares).alias("profile"))


def find_peer_groups(
    balances: DataFrame, n_groups: int = 5, n_starts: int = 3, seed: int = 0
) -> PeerGroups:
    """Cluster the `cost_profiles` with k-means, keeping the lowest-cost of ``n_starts`` runs."""
    profiles = materialize(cost_profiles(balances), "cost-profiles")
    assignments = _assign_clusters(profiles, n_groups, range(seed, seed + n_starts))

    centroid = F.array(*(F.avg(F.col("profile")[i]) for i in range(len(COST_ACCOUNTS))))
    groups = assignments.groupBy("peer_group").agg(
        F.count("*").alias("n_insurers"), centroid.alias("mean_profile")
    )
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one row per group.
    members = assignments.join(F.broadcast(groups), "peer_group").select(
        "reg_ans", "peer_group", distance.alias("distance")
    )
    return PeerGroups(members, groups)


def _assign_clusters(profiles: DataFrame, n_groups: int, seeds: range) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("peer_group", F.lit(0))
    points = profiles.withColumn("features", array_to_vector("profile"))

    # Use one initialization step per cluster to find even rare profiles close to a common one.
    kmeans = KMeans(k=n_groups, initSteps=n_groups, maxIter=100, solver="row")

    @inheritable_thread_target(profiles.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return kmeans.fit(points, {kmeans.seed: seed})

    with ThreadPoolExecutor() as pool:
        best_model = min(
            pool.map(fit, seeds), key=lambda model: model.summary.trainingCost
        )
    return (
        best_model.transform(points)
        .withColumnRenamed("prediction", "peer_group")
        .drop("features")
    )
