"""K-means clustering of epicenters into geographic zones."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    floor,
    get,
    lit,
)

from tremorlake.functions.sphere import AXES, position
from tremorlake.sources.scratch import materialize, materialize_with_count

# Epicenters are pre-aggregated into voxels of about 13 km; roughly five million cover the globe.
_CUBES_PER_RADIUS = 500
_POOLS_PER_TASK = 20_000
# Coordinates are summed as fixed-point integers so that the sums do not depend on row order.
_STEPS = 1_000_000


def epicenter_clusters(quakes: DataFrame, k: int = 20, seed: int = 1) -> DataFrame:
    """Assign each earthquake to the nearest of `k` k-means centers on the unit sphere.

    Events are scanned twice, for voxel aggregation and for assignment; k-means iterates only over
    the voxels. Results are deterministic for the same events and seed, regardless of data layout.
    """
    points = materialize(
        quakes.select("id", *position(col("latitude"), col("longitude"), 1.0))
    )
    voxel_key = array(*[floor(col(axis) * _CUBES_PER_RADIUS) for axis in AXES]).alias(
        "cube"
    )
    means = [
        (F.sum(floor(col(a) * _STEPS)) / count("*") / _STEPS).alias(a) for a in AXES
    ]
    voxels, num_voxels = materialize_with_count(
        points.groupBy(voxel_key).agg(count("*").alias("weight"), *means)
    )
    centers = (
        _fit_centers(voxels, num_voxels, k, seed) if num_voxels else [[0.0, 0.0, 0.0]]
    )

    def squared_distance(center: list[float]) -> Column:
        offsets = [col(axis) - coordinate for axis, coordinate in zip(AXES, center)]
        return sum(offset * offset for offset in offsets)

    zone_no = (array_position("distances", array_min("distances")) - 1).cast("int")
    assigned_center = [
        get(lit(list(values)), "zone_no").alias(f"center_{axis}")
        for axis, values in zip(AXES, zip(*centers))
    ]
    return (
        points.withColumn("distances", array(*map(squared_distance, centers)))
        .withColumn("zone_no", zone_no)
        .select("id", "zone_no", *assigned_center)
    )


def _fit_centers(
    voxels: DataFrame, num_voxels: int, k: int, seed: int
) -> list[list[float]]:
    # Random initialization depends on partitioning and row order, so make both deterministic.
    num_partitions = num_voxels // _POOLS_PER_TASK + 1
    partitioned = voxels.repartition(num_partitions, "cube").sortWithinPartitions(
        "cube"
    )
    vectors = VectorAssembler(inputCols=list(AXES), outputCol="features").transform(
        partitioned
    )
    model = KMeans(k=k, seed=seed, weightCol="weight", maxIter=50, tol=0.002).fit(
        vectors
    )
    return sorted(center.round(9).tolist() for center in model.clusterCenters())
