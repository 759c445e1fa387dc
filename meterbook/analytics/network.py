"""Graph analytics on zones. A single scan aggregates trips into routes, which form the edges."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.folders import materialize
from meterbook.functions.times import duration_seconds
from meterbook.operators import graphs
from meterbook.operators.quantiles import exact_quantiles, histogram
from meterbook.operators.staging import filter_known_routes
from meterbook.schemas import ROUTE_COLUMNS
from meterbook.sources.dataset import Dataset


def _build_route_graph(trips: DataFrame) -> DataFrame:
    return materialize(
        filter_known_routes(trips)
        .groupBy(*ROUTE_COLUMNS)
        .count()
        .toDF("source", "target", "weight")
    )


def flow_rank(trips: DataFrame) -> DataFrame:
    """Compute each zone's PageRank on the route graph, with edges weighted by trip count."""
    edges = _build_route_graph(trips)
    return (
        graphs.degrees(edges)
        .join(graphs.page_rank(edges), "node")
        .toDF("location_id", "pickups", "dropoffs", "score")
    )


def travel_times(trips: DataFrame) -> DataFrame:
    """Compute shortest paths from the busiest zone, with edges weighted by median duration."""
    median_durations = exact_quantiles(
        histogram(filter_known_routes(trips), ROUTE_COLUMNS, duration_seconds()),
        ROUTE_COLUMNS,
        {"seconds": Fraction(1, 2)},
    )
    edges = materialize(median_durations.toDF("source", "target", "weight", "seconds"))
    zones = graphs.degrees(edges)
    busiest_zone_id = zones.agg(F.expr("min_by(node, (-outgoing, node))")).collect()[0][
        0
    ]
    duration_edges = edges.filter("source <> target").selectExpr(
        "source", "target", "seconds AS weight"
    )
    paths = graphs.shortest_paths(
        duration_edges, zones.select("node").filter(F.col("node") == busiest_zone_id)
    )
    return zones.join(paths, "node", "left").select(
        F.col("node").alias("location_id"),
        F.lit(busiest_zone_id).cast("bigint").alias("origin_id"),
        F.col("length").alias("travel_seconds"),
        F.col("hops").alias("legs"),
    )


def catchments(trips: DataFrame) -> DataFrame:
    """Link each zone to its top destination other than itself and find the connected components."""
    edges = _build_route_graph(trips)
    top_destinations = (
        edges.filter("source <> target")
        .groupBy(F.col("source").alias("node"))
        .agg(F.expr("min_by(target, (-weight, target)) AS main_destination"))
    )
    zones = materialize(graphs.degrees(edges).join(top_destinations, "node", "left"))
    pointers = zones.selectExpr("node", "coalesce(main_destination, node) AS next")
    zone_components = zones.join(graphs.pointer_components(pointers), "node")
    component_stats = zone_components.groupBy("component").agg(
        F.min("node").alias("catchment_id"),
        F.count("*").alias("catchment_zones"),
        F.sum("outgoing").alias("catchment_trips"),
    )
    return zone_components.join(component_stats, "component").selectExpr(
        "node AS location_id", "main_destination", *component_stats.columns[1:]
    )


def service_areas(trips: DataFrame) -> DataFrame:
    """Group zones into service areas using community detection on the route graph.

    Each community is identified by its smallest zone id. ``inside_share`` is the fraction of trips
    starting in the community that also end in it.
    """
    edges = _build_route_graph(trips)
    memberships = materialize(graphs.detect_communities(edges))
    community_edges = edges.join(
        memberships.toDF("source", "community"), "source"
    ).join(memberships.toDF("target", "arrival"), "target")
    trip_stats = community_edges.groupBy("community").agg(
        F.sum("weight").alias("community_trips"),
        F.expr("sum(if(arrival = community, weight, 0)) / sum(weight) AS inside_share"),
    )
    communities = memberships.groupBy("community").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_zones")
    )
    return (
        memberships.join(communities, "community")
        .join(trip_stats, "community", "left")
        .fillna(0, "community_trips")
        .drop("community")
        .withColumnRenamed("node", "location_id")
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's PageRank score, the long-run probability that a cab is in that zone."""
    return flow_rank(Dataset(spark, data_dir).trips())


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest typical travel time from the busiest zone to every other zone."""
    return travel_times(Dataset(spark, data_dir).trips())


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones grouped into catchment areas by their most frequent destination."""
    return catchments(Dataset(spark, data_dir).trips())


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones grouped into service areas by the trip volume between them."""
    return service_areas(Dataset(spark, data_dir).trips())
