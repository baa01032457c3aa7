"""Connected components and hop distances of a large graph, with durable per-round state.

Connected components use the alternating large-star / small-star method (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014), which needs a number of rounds
logarithmic in the graph size rather than one round per hop of the longest chain. Each
round is a handful of DataFrame aggregations and equi-joins; nothing is collected.

Text ids are numbered once in binary string order (a global sort, then
``monotonically_increasing_id``, which increases across the range-sorted partitions). The
rounds then shuffle 8-byte numbers, and because the numbering keeps the order, the
smallest number in a component is its smallest id.

Hot vertices: in late rounds most edges of a giant component point at one root. The
minimum per vertex is therefore written to files before each join, so that both join
sides come straight from a shuffle and adaptive execution can split the root's partition.
Joins with a side that grows with the graph are merge joins: broadcasts would pass that side
through the driver in every round.

Durability: every round's edge set is written as Parquet into its own folder under
``state_dir``; a folder counts only once Spark's commit marker is in it. A job stopped
part-way resumes from the last committed round when it is started again with the same
``state_dir`` and the same input graph. The input's fingerprint is stored before anything
it guards, so a stop at any point leaves a state that only the same input can resume.
Lineage never grows beyond one step, and a lost executor costs at most one round.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import storage

_ROUND_PREFIX = "round="
_LEVEL_PREFIX = "level="


@dataclass(frozen=True)
class _Step:
    number: int
    folder: str
    token: str


def committed_steps(spark: SparkSession, state_dir: str, prefix: str) -> list[_Step]:
    steps = []
    for name in storage.list_subfolders(spark, state_dir):
        if not name.startswith(prefix):
            continue
        number, _, token = name[len(prefix):].partition(".")
        folder = f"{state_dir}/{name}"
        if number.isdigit() and storage.is_committed(spark, folder):
            steps.append(_Step(int(number), folder, token))
    return sorted(steps, key=lambda s: s.number)


def _step_folder(state_dir: str, prefix: str, number: int, token: str) -> str:
    return f"{state_dir}/{prefix}{number:05d}.{token}"


def orient_edges(edges: DataFrame) -> DataFrame:
    """Undirected simple edges: nulls and self-loops dropped, each edge stored once as
    (larger id, smaller id)."""
    return (
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
    )


def repointed(edges: DataFrame, nearest: DataFrame) -> DataFrame:
    """Each edge (v, u), v > u, re-pointed at the smallest neighbour of u if u has a smaller one."""
    return edges.join(nearest.hint("merge"), F.col("dst") == F.col("__u"), "left").select(
        "src", F.coalesce("__m", "dst").alias("dst"), F.col("__m").isNotNull().alias("changed")
    )


def star_round(edges: DataFrame, folder: str) -> DataFrame:
    """One large-star step followed by one small-star step over oriented edges.

    Returns ``(src, dst, changed)``. No row is changed exactly when the input already was
    a forest of stars centred on their smallest members, which is then also the output.
    The steps in between are written under ``folder``.
    """
    spark = edges.sparkSession

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # Large-star. Minima aggregate map-side first, so a hub with many
    # neighbours costs one row per task before the shuffle.
    nearest = written(edges.groupBy(F.col("src").alias("__u")).agg(F.min("dst").alias("__m")), "nearest")
    large = written(repointed(edges, nearest), "large")
    # Small-star: each vertex links itself and its smaller neighbours to the smallest of them.
    centres = written(
        large.groupBy(F.col("src").alias("__u")).agg(F.min("dst").alias("__m"), F.max("changed").alias("changed")),
        "centres",
    )
    leaves = (
        large.select("src", "dst")
        .join(centres.select("__u", "__m").hint("merge"), F.col("src") == F.col("__u"))
        .where(F.col("dst") != F.col("__m"))
        .select(F.col("dst").alias("src"), F.col("__m").alias("dst"), F.lit(True).alias("changed"))
    )
    stars = centres.select(F.col("__u").alias("src"), F.col("__m").alias("dst"), "changed")
    return leaves.unionByName(stars).groupBy("src", "dst").agg(F.max("changed").alias("changed"))


def star_forest(edges: DataFrame, state_dir: str, *, max_rounds: int = 100) -> DataFrame:
    """``(src, dst)``: every vertex that has an edge and is not the smallest of its
    component, with that smallest member.

    ``edges`` are ``(src, dst)`` with ids of any ordered type; direction, repeats, loops and
    nulls do not matter. Resumes after the last committed round of ``state_dir``. Raises
    rather than return partial labels when ``max_rounds`` is reached.
    """
    spark = edges.sparkSession
    token = uuid.uuid4().hex[:8]
    done = committed_steps(spark, state_dir, _ROUND_PREFIX)
    if done:
        current = done[-1]
    else:
        current = _Step(0, _step_folder(state_dir, _ROUND_PREFIX, 0, token), token)
        orient_edges(edges).withColumn("changed", F.lit(True)).write.parquet(current.folder)
    while True:
        stars = spark.read.parquet(current.folder)
        if stars.where("changed").limit(1).count() == 0:
            return stars.select("src", "dst")
        if current.number >= max_rounds:
            raise RuntimeError(
                f"connected components did not converge in {max_rounds} rounds; state kept in {state_dir}"
            )
        number = current.number + 1
        following = _Step(number, _step_folder(state_dir, _ROUND_PREFIX, number, token), token)
        work = _step_folder(state_dir, "work=", number, token)
        star_round(stars.select("src", "dst"), work).write.parquet(following.folder)
        storage.remove_own_folder(spark, work)
        if current.token == token:
            storage.remove_own_folder(spark, current.folder)
        current = following


def fingerprint(frame: DataFrame, *cols: str) -> tuple[int, str]:
    """Order-independent fingerprint of a frame's columns: row count and a hash sum."""
    row = frame.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).cast("string").alias("h")
    ).first()
    return int(row["n"]), str(row["h"] or 0)


def check_fingerprint(spark: SparkSession, state_dir: str, found: tuple[int, str]) -> None:
    """Raise unless ``state_dir`` was begun with the same fingerprint; store it when it is new."""
    kept = storage.kept_frame(
        spark, state_dir, "fingerprint", lambda: spark.createDataFrame([found], "n long, h string").coalesce(1)
    ).first()
    if (int(kept["n"]), str(kept["h"])) != found:
        raise ValueError(f"{state_dir} belongs to another input; pass a fresh state folder")


def number_ids(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, vid, is_vertex)`` for every vertex and edge end, ``vid`` increasing with ``id``.

    One range-partitioned sort; nothing is collected.
    """
    ends = (
        vertices.select("id", F.lit(True).alias("v"))
        .unionByName(edges.select(F.col("src").alias("id"), F.lit(False).alias("v")))
        .unionByName(edges.select(F.col("dst").alias("id"), F.lit(False).alias("v")))
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max("v").alias("is_vertex"))
    )
    return ends.orderBy("id").select("id", F.monotonically_increasing_id().alias("vid"), "is_vertex")


def numbered(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Edges with both ends as numbers; an edge naming an unnumbered id is dropped."""
    return edges.join(ids.select(F.col("id").alias("src"), F.col("vid").alias("__s")).hint("merge"), "src").join(
        ids.select(F.col("id").alias("dst"), F.col("vid").alias("__d")).hint("merge"), "dst"
    ).select(F.col("__s").alias("src"), F.col("__d").alias("dst"))


def connected_components(
    vertices: DataFrame, edges: DataFrame, state_dir: str, *, max_rounds: int = 100
) -> DataFrame:
    """Label every vertex ``(id)`` with ``component`` = the smallest id of its component.

    Edge direction is ignored; vertices with no edge label themselves. Null ids are
    dropped. Raises rather than return partial labels when ``max_rounds`` is reached.
    """
    spark = vertices.sparkSession
    state_dir = state_dir.rstrip("/")
    check_fingerprint(spark, state_dir, fingerprint(edges, "src", "dst"))
    ids = storage.kept_frame(spark, state_dir, "ids", lambda: number_ids(vertices, edges))
    stars = star_forest(numbered(orient_edges(edges), ids), state_dir, max_rounds=max_rounds).select(
        F.col("src").alias("__leaf"), F.col("dst").alias("__centre")
    )
    # Each vertex finds its centre by its own number (one row per key on both sides);
    # the centre's number is then turned back into its id.
    centres = (
        ids.where(F.col("is_vertex"))
        .join(stars.hint("merge"), F.col("vid") == F.col("__leaf"), "left")
        .select("id", F.coalesce("__centre", "vid").alias("__centre"))
    )
    names = ids.select(F.col("vid").alias("__centre"), F.col("id").alias("component"))
    return centres.join(names.hint("merge"), "__centre").select("id", "component")


def merge_new_edges(labels: DataFrame, new_edges: DataFrame, state_dir: str, *, max_rounds: int = 100) -> DataFrame:
    """Group labels after adding ``new_edges`` to the graph that ``labels`` describes.

    Only the groups the new edges touch are recomputed: their members, as star edges to
    their labels, plus the new edges go through connected components; every other group
    keeps its label. New vertices enter as they appear in the new edges.
    """
    ends = new_edges.select(F.col("src").alias("id")).unionByName(new_edges.select(F.col("dst").alias("id")))
    touched = labels.join(ends.distinct(), "id", "left_semi").select("component").distinct()
    affected = labels.join(touched, "component", "left_semi")
    kept = labels.join(touched, "component", "left_anti")
    edges = new_edges.select("src", "dst").unionByName(
        affected.select(F.col("id").alias("src"), F.col("component").alias("dst"))
    )
    vertices = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    merged = connected_components(vertices, edges, state_dir, max_rounds=max_rounds)
    return kept.select("id", "component").unionByName(merged)


def rounds_used(spark: SparkSession, state_dir: str) -> int:
    """How many star rounds the last committed state of ``state_dir`` took (the last
    one confirms that nothing moved any more)."""
    steps = committed_steps(spark, state_dir.rstrip("/"), _ROUND_PREFIX)
    return steps[-1].number if steps else 0


def component_sizes(membership: DataFrame) -> DataFrame:
    """``(component, count)``: members per component."""
    return membership.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def sort_components(sizes: DataFrame) -> DataFrame:
    """Largest component first; ties by label ascending."""
    return sizes.orderBy(F.col("count").desc(), F.col("component").asc())


def hops_from_labels(membership: DataFrame, edges: DataFrame, state_dir: str) -> DataFrame:
    """For every vertex: its component label and the fewest hops from that label to it.

    A breadth-first search from all labels at once (each vertex is reachable only from
    its own label), on numbered ids. In an undirected graph every neighbour of a level-k
    vertex lies on level k-1, k or k+1, so a new level is the neighbours of level k minus
    levels k and k-1; no growing visited set is joined.

    Edges into settled vertices are spent. The adjacency list is rewritten without them
    whenever half of the vertices it still led to have been settled, so a long chain's last
    levels read a short list. Each level is its own committed folder, and a restart resumes
    after the last one.
    """
    spark = membership.sparkSession
    token = uuid.uuid4().hex[:8]
    state_dir = state_dir.rstrip("/")
    check_fingerprint(spark, state_dir, fingerprint(edges, "src", "dst"))
    ids = storage.kept_frame(
        spark,
        state_dir,
        "ids",
        lambda: membership.select("id", "component", F.monotonically_increasing_id().alias("vid")),
    )

    def both_ways() -> DataFrame:
        one_way = numbered(orient_edges(edges), ids)
        return one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst")))

    adjacency, adjacency_own = storage.kept_frame(spark, state_dir, "adjacency", both_ways), ""
    levels = committed_steps(spark, state_dir, _LEVEL_PREFIX)
    if not levels:
        first = _step_folder(state_dir, _LEVEL_PREFIX, 0, token)
        ids.where(F.col("id") == F.col("component")).select("vid", F.lit(0).cast("bigint").alias("hops")).write.parquet(
            first
        )
        levels = [_Step(0, first, token)]

    def settled(steps: list[_Step]) -> DataFrame:
        return spark.read.parquet(*[s.folder for s in steps])

    open_vertices, since = ids.count(), settled(levels).count()
    while True:
        if 2 * since >= open_vertices:
            target = f"{state_dir}/left={len(levels):05d}.{token}"
            spent = settled(levels).select(F.col("vid").alias("dst"))
            adjacency.join(spent, "dst", "left_anti").write.parquet(target)
            if adjacency_own:
                storage.remove_own_folder(spark, adjacency_own)
            adjacency, adjacency_own = spark.read.parquet(target), target
            open_vertices, since = open_vertices - since, 0
        number = levels[-1].number + 1
        folder = _step_folder(state_dir, _LEVEL_PREFIX, number, token)
        reached = (
            adjacency.join(settled(levels[-1:]).select(F.col("vid").alias("src")), "src", "left_semi")
            .select(F.col("dst").alias("vid"))
            .distinct()
        )
        reached.join(settled(levels[-2:]), "vid", "left_anti").select(
            "vid", F.lit(number).cast("bigint").alias("hops")
        ).write.parquet(folder)
        found = spark.read.schema("vid long, hops long").parquet(folder).count()
        if not found:
            break
        levels.append(_Step(number, folder, token))
        since += found
    return ids.join(settled(levels), "vid").select("id", "component", "hops")
