"""River network jobs: upstream closure, network validation, delineation.

The network is a table of edges ``basin_id -> next_down_id`` (0 drains out).
Walks go downstream by pointer doubling: each round, every basin takes over where
the basin it points at points to, so the reach doubles and rounds grow with the
logarithm of the longest river, not with its length.  Each round ends in a
checkpoint, which keeps its plan flat and survives a lost executor.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroframe.functions import geometry
from hydroframe.session import cut_lineage


def follow_down(basins: DataFrame, stops: DataFrame) -> DataFrame:
    """Where each basin's water first meets a basin of ``stops`` or leaves the network.

    Columns: ``basin_id``, ``at`` (the basin reached, 0 for an outlet, or an unknown
    id), ``steps`` edges away, and ``stopped``.  Basins that are not stopped drain into
    a cycle without a stop; their ``at`` is then a basin on that cycle, and every basin
    on it is the ``at`` of some such basin.
    """
    links = basins.select("basin_id", F.col("next_down_id").alias("at")).distinct()
    ends = (links.select(F.col("basin_id").alias("at")).join(stops.select(F.col("basin_id").alias("at")).distinct(),
                                                             "at", "left_anti").withColumn("goes_on", F.lit(True)))
    walks = cut_lineage(links.join(ends, "at", "left").select(
        "basin_id", "at", F.lit(1).cast("long").alias("steps"), F.col("goes_on").isNull().alias("stopped")))
    for _ in range(walks.count().bit_length()):
        if walks.where(~F.col("stopped")).isEmpty():
            break
        onward = walks.select(F.col("basin_id").alias("at"), F.col("at").alias("next"),
                              F.col("steps").alias("more"), F.col("stopped").alias("ends"))
        moved = walks.where(~F.col("stopped")).join(onward, "at").select(
            "basin_id", F.col("next").alias("at"), (F.col("steps") + F.col("more")).alias("steps"), F.col("ends").alias("stopped"))
        walks = cut_lineage(walks.where("stopped").unionByName(moved))
    return walks


def _all_below(nearest: DataFrame) -> DataFrame:
    """Every pair of a gauged basin and one below it, from each one's nearest, with the fewest steps."""
    pairs, size = cut_lineage(nearest), -1
    while (now := pairs.count()) != size:
        size = now
        further = pairs.alias("a").join(pairs.alias("b"), F.col("a.below") == F.col("b.origin")).select(
            F.col("a.origin").alias("origin"), F.col("b.below").alias("below"), (F.col("a.steps") + F.col("b.steps")).alias("steps"))
        pairs = cut_lineage(pairs.unionByName(further).groupBy("origin", "below").agg(F.min("steps").alias("steps")))
    return pairs


def upstream_closure(origins: DataFrame, basins: DataFrame) -> DataFrame:
    """(station_id, basin_id, depth): the origin basin and all basins draining into it.

    ``origins`` holds (station_id, basin_id).  Depth is the number of edges to
    the origin.  Each basin is followed to the next gauged basin, and from there
    only gauged basins are followed, so a pair is made for each row of the result.
    """
    gauged = origins.select("basin_id").distinct()
    down = follow_down(basins, gauged).join(gauged.withColumnRenamed("basin_id", "at"), "at").select(
        F.col("basin_id"), F.col("at").alias("below"), "steps")
    nearest = down.join(gauged, "basin_id", "left_semi").withColumnRenamed("basin_id", "origin")
    itself = gauged.select(F.col("basin_id").alias("origin"), F.col("basin_id").alias("below"), F.lit(0).cast("long").alias("steps"))
    onward = (_all_below(nearest).unionByName(itself)
              .select(F.col("origin").alias("below"), F.col("below").alias("basin"), F.col("steps").alias("more")))
    reached = (down.join(onward, "below").select("basin_id", F.col("basin").alias("origin"), (F.col("steps") + F.col("more")).alias("depth"))
               .unionByName(gauged.select("basin_id", F.col("basin_id").alias("origin"), F.lit(0).cast("long").alias("depth")))
               .groupBy("origin", "basin_id").agg(F.min("depth").cast("int").alias("depth")))
    return (origins.select("station_id", F.col("basin_id").alias("origin")).distinct().join(reached, "origin")
            .select("station_id", "basin_id", "depth"))


def network_faults(basins: DataFrame) -> DataFrame:
    """(basin_id, fault) for dangling links, cycles, and basins that never reach an outlet."""
    ids = basins.select(F.col("basin_id").alias("next_down_id")).distinct()
    dangling = (basins.filter(F.col("next_down_id") != 0).join(ids, "next_down_id", "left_anti")
                .select("basin_id", F.lit(True).alias("dangling")).distinct())
    walks = follow_down(basins, basins.select("basin_id").limit(0))
    cycles = walks.filter(~F.col("stopped")).select(F.col("at").alias("basin_id"), F.lit(True).alias("cycle")).distinct()
    fault = F.when(F.col("dangling"), "dangling").when(F.col("cycle"), "cycle").otherwise("no_outlet")
    return (walks.filter(~F.col("stopped") | (F.col("at") != 0))
            .join(dangling, "basin_id", "left").join(cycles, "basin_id", "left")
            .select("basin_id", fault.alias("fault")))


def closure_area(closure: DataFrame, basins: DataFrame, gauges: DataFrame) -> DataFrame:
    """Basins and summed area of each gauge's closure next to its reported area."""
    summed = (closure.join(basins.select("basin_id", "area_km2"), "basin_id")
              .groupBy("station_id").agg(F.count(F.lit(1)).alias("n_basins"),
                                         F.sum("area_km2").alias("area_km2")))
    reported = gauges.select("station_id", F.col("area_km2").alias("reported_km2"))
    return (summed.join(reported, "station_id", "left")
            .select("station_id", "n_basins", "area_km2", "reported_km2",
                    F.try_divide("area_km2", F.when(F.col("reported_km2") != 0, F.col("reported_km2")))
                    .alias("ratio")))


def _rings(edges: list[tuple]) -> list[list[tuple]]:
    """Chain undirected edges into closed rings; where rings touch, each is closed as soon as it can be."""
    beside: dict[tuple, list[tuple]] = {}
    for a, b in edges:
        beside.setdefault(a, []).append(b)
        beside.setdefault(b, []).append(a)
    rings = []
    for start in sorted(beside):
        while beside[start]:
            ring, place = [start], {start: 0}
            while beside[ring[-1]]:
                step = beside[ring[-1]].pop()
                beside[step].remove(ring[-1])
                if step in place:
                    at = place[step]
                    rings.append([*ring[at:], step])
                    for left in ring[at + 1:]:
                        del place[left]
                    del ring[at + 1:]
                else:
                    place[step] = len(ring)
                    ring.append(step)
    return rings


def _holds(ring: list[tuple], x: float, y: float) -> bool:
    """Even-odd test of a point against one ring."""
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:], strict=False):
        if (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (y2 - y1):
            inside = not inside
    return inside


def _parts(rings: list[list[tuple]]) -> list[list[list[tuple]]]:
    """Outer rings, each followed by its holes."""
    middle = [((r[0][0] + r[1][0]) / 2, (r[0][1] + r[1][1]) / 2) for r in rings]
    around = [[j for j, other in enumerate(rings) if j != i and _holds(other, *middle[i])] for i in range(len(rings))]
    return [[ring, *(rings[j] for j in range(len(rings)) if i in around[j] and len(around[j]) == len(around[i]) + 1)]
            for i, ring in enumerate(rings) if len(around[i]) % 2 == 0]


def delineate(closure: DataFrame, basins: DataFrame) -> DataFrame:
    """Outline of each gauge's catchment: the union of its upstream sub-basins.

    Edges shared by two member basins cancel; those that occur once are chained
    into closed rings.  ``polygons`` has the layout of the catchments table (parts,
    rings, points; later rings of a part are holes).  ``nothing_upstream`` marks
    gauges whose closure is only their own basin.
    """
    edges = geometry.ring_edges(basins, ["basin_id"], "polygon")
    p1, p2 = F.struct(F.col("x1").alias("x"), F.col("y1").alias("y")), F.struct(F.col("x2").alias("x"), F.col("y2").alias("y"))
    undirected = edges.select("basin_id", F.least(p1, p2).alias("a"), F.greatest(p1, p2).alias("b"))
    sizes = closure.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_basins"))
    boundary = (closure.join(undirected, "basin_id").groupBy("station_id", "a", "b").agg(F.count(F.lit(1)).alias("uses"))
                .filter(F.col("uses") == 1)
                .select("station_id", F.col("a.x").alias("x1"), F.col("a.y").alias("y1"), F.col("b.x").alias("x2"), F.col("b.y").alias("y2")))

    def outline(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        pairs = [((x1, y1), (x2, y2)) for x1, y1, x2, y2 in own[["x1", "y1", "x2", "y2"]].itertuples(index=False)]
        parts = [[[{"x": x, "y": y} for x, y in ring] for ring in part] for part in _parts(_rings(pairs))]
        return pd.DataFrame({"station_id": [key[0]], "polygons": [parts]})

    outlines = boundary.groupBy("station_id").applyInPandas(
        outline, "station_id string, polygons array<array<array<struct<x: double, y: double>>>>")
    return (sizes.join(outlines, "station_id", "left")
            .select("station_id", "n_basins", (F.col("n_basins") == 1).alias("nothing_upstream"), "polygons"))


def compare_cells(outline_cells: DataFrame, basin_cells: DataFrame, closure: DataFrame) -> DataFrame:
    """Grid cells of each station's stored outline against those of its upstream sub-basins.

    ``outline_cells`` has station_id, x and y; ``basin_cells`` has basin_id, x and y.  A cell
    counts once however many sub-basins hold it; a station in either input gets a row.
    """
    upstream = closure.join(basin_cells, "basin_id", "left").select("station_id", "x", "y")
    cells = (outline_cells.select("station_id", "x", "y", F.lit(1).alias("outline"), F.lit(0).alias("network"))
             .unionByName(upstream.withColumns({"outline": F.lit(0), "network": F.col("x").isNotNull().cast("int")}))
             .groupBy("station_id", "x", "y").agg(F.max("outline").alias("outline"), F.max("network").alias("network")))
    return cells.groupBy("station_id").agg(
        F.sum("outline").alias("n_outline"), F.sum("network").alias("n_network"),
        F.sum(F.col("outline") * F.col("network")).alias("n_both"))
