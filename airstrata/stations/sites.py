"""Clustering of co-located stations into sites, including stations relisted under a new id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from airstrata.functions import geo
from airstrata.operators.proximity import cluster_by_proximity
from airstrata.stations.listings import latest_listings
from airstrata.storage.scratch import materialize


def group_into_sites(snapshots: DataFrame, max_distance_km: float = 1.0) -> DataFrame:
    """Assign each station to a site: a connected component of neighbours within ``max_distance_km``.

    The site id is the lowest station id in the site. A station without valid coordinates forms a
    single-station site.
    """
    lat, lon = col("lat"), col("lon")
    stations = materialize(latest_listings(snapshots, ["lat", "lon"]), "stations")
    has_valid_coords = coalesce(geo.is_valid_coordinate(lat, lon), lit(False))
    points = stations.where(has_valid_coords).select(
        "location_id", *geo.to_cartesian(lat, lon)
    )
    clustered = materialize(
        cluster_by_proximity(points, geo.chord_km(max_distance_km)), "linked"
    )
    sites = clustered.groupBy("cluster").agg(
        F.min("location_id").alias("site_id"), count("*").alias("site_size")
    )
    output_cols = ["location_id", "site_id", "site_size", "neighbour_count"]
    without_coords = stations.where(~has_valid_coords).withColumns(
        {"site_id": col("location_id"), "site_size": lit(1), "neighbour_count": lit(0)}
    )
    # Materialize first so that AQE can split the skewed join partition of a very large site.
    with_coords = clustered.join(materialize(sites, "sites"), "cluster")
    return with_coords.select(*output_cols).unionByName(
        without_coords.select(*output_cols)
    )
