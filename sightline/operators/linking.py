"""Clusters of report positions linked as the same sighting.

Two positions link when their lines are byte-equal, or when they share a
nonzero sighted_at, the same non-empty location and the same non-empty
shape.  Equal lines also share those three fields, so links never form
chains: a cluster is all positions with the same sighting key, or with the
same line where a line has no such key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import fields as fx
from sightline.session import checkpoint_root

POSITION = ["source_file", "line_offset"]


def link_key(value: str | F.Column = "value") -> F.Column:
    """SHA-256 digest of a line's sighting key, or of the line without one.

    The two kinds are tagged so that they never meet.  Digests are taken
    before any shuffle, so only 32 bytes per position move, never the texts.
    """
    v = fx.as_column(value)
    sighted = fx.coerce_date(fx.field(v, fx.SIGHTED_AT))
    location = fx.field(v, fx.LOCATION)
    shape = F.btrim(fx.field(v, fx.SHAPE), F.lit(fx.CONTROL_AND_SPACE))
    has_sighting_key = (sighted != 0) & (location != "") & (shape != "")
    text = F.when(
        has_sighting_key, F.concat_ws("\t", F.lit("s"), sighted.cast("string"), location, shape)
    ).otherwise(F.concat(F.lit("v\t"), v))
    return F.unhex(F.sha2(text, 256))


def clustered_positions(lines: DataFrame, *columns: str | F.Column) -> DataFrame:
    """Positions in clusters of two or more, with ``columns`` of their rows:
    source_file, line_offset, cluster_file, cluster_offset (the cluster's
    smallest position) and cluster_size.

    The clusters are stored with one row per key, so that adaptive execution
    can split a key that many positions share.
    """
    checkpoint_root(lines.sparkSession)
    nodes = (
        lines.where(fx.is_well_formed("value"))
        .select(*POSITION, link_key().alias("key"), *columns).distinct()
    )
    clusters = (
        nodes.groupBy("key")
        .agg(F.min(F.struct(*POSITION)).alias("first"), F.count(F.lit(1)).alias("cluster_size"))
        .where(F.col("cluster_size") >= 2)
        .checkpoint()
    )
    return nodes.join(clusters, "key").drop("key").withColumns({
        "cluster_file": F.col("first.source_file"), "cluster_offset": F.col("first.line_offset"),
    }).drop("first")


def linked_report_clusters(lines: DataFrame) -> DataFrame:
    """One row per position in a cluster of two or more linked positions."""
    return clustered_positions(lines).select(*POSITION, "cluster_file", "cluster_offset", "cluster_size")


def linked_cluster_summary(lines: DataFrame) -> DataFrame:
    """Per cluster of linked positions: its size, files, first and last
    arrival and the distinct shapes, to review likely duplicate sightings."""
    shape = fx.clean_shape(fx.field("value", fx.SHAPE)).alias("shape")
    positions = clustered_positions(lines, "received_at", shape)
    return positions.groupBy("cluster_file", "cluster_offset").agg(
        F.max("cluster_size").alias("cluster_size"),
        F.count_distinct("source_file").alias("files"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.array_sort(F.collect_set("shape")).alias("shapes"),
    )
