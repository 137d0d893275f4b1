"""Compression of vectors: each of their parts becomes the number of its nearest codebook entry.

Codebooks are refined over all vectors, with whole numbers throughout, so results don't depend on
how rows are spread. For each block of vectors and each part position, the parts are stored once as
a metric tree of balls, built from the middle: far-apart anchors gather the points nearest to them,
each group is split further in the same way, and the groups' balls are then joined in pairs up to a
root. A ball keeps the sum and number of its points. In each round the balls inherit from their
parents the entries that can still be nearest to any of their points; a ball with only one left
adds its sum and number to that entry, without a look at its points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featuresynth.llm.fast_bpe import ranges
from featuresynth.llm.vectors import scaled, usable
from featuresynth.session import run_dir

BLOCK_ROWS = 2_048
LEAF_POINTS = 12

# Columns of the balls' matrix; the sum of the points follows.
START, STOP, LEFT, RIGHT, RADIUS, SUM = range(6)


def _length(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x * x).sum(-1))


def _anchor_groups(points: np.ndarray) -> list[np.ndarray]:
    """Positions of the points nearest to each of about sqrt(n) anchors, which lie far apart."""
    anchors = [0]
    owner = np.zeros(len(points), np.int64)
    distance = _length(points - points[0])
    while len(anchors) < len(points) ** 0.5:
        new = int(distance.argmax())
        if not distance[new]:
            break
        # A point closer to its anchor than half the way to the new one stays where it is.
        half = _length(points[anchors] - points[new]) / 2
        near = np.flatnonzero(distance > half[owner])
        to_new = _length(points[near] - points[new])
        closer = to_new < distance[near]
        owner[near[closer]] = len(anchors)
        distance[near[closer]] = to_new[closer]
        anchors.append(new)
    order = np.argsort(owner, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(owner[order])) + 1)


def _tree(points: np.ndarray, rows: np.ndarray):
    """Nested pairs of subtrees; a leaf is the array of its rows."""
    groups = _anchor_groups(points[rows]) if len(rows) > LEAF_POINTS else [rows]
    if len(groups) == 1:
        return rows
    groups = [rows[g] for g in groups]
    trees = [_tree(points, g) for g in groups]
    weight = np.array([len(g) for g in groups], np.float64)
    center = np.array([points[g].mean(0) for g in groups])
    radius = np.array([_length(points[g] - c).max() for g, c in zip(groups, center)])
    # Twice the radius of the smallest ball around each two balls; the tightest pair is joined.
    width = _length(center[:, None] - center) + radius[:, None] + radius
    np.fill_diagonal(width, np.inf)
    for _ in range(len(trees) - 1):
        i, j = divmod(int(width.argmin()), len(trees))
        middle = (weight[i] * center[i] + weight[j] * center[j]) / (weight[i] + weight[j])
        radius[i] = max(radius[k] + _length(center[k] - middle) for k in (i, j))
        center[i], weight[i] = middle, weight[i] + weight[j]
        trees[i] = (trees[i], trees[j])
        width[j] = width[:, j] = np.inf
        alive = np.isfinite(width[i])
        width[i, alive] = width[alive, i] = _length(center[alive] - middle) + radius[alive] + radius[i]
    return trees[int(weight.argmax())]


def build_balls(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The balls over some points, root first, and the order in which they hold the points.

    Each ball covers the points from START to STOP in that order; LEFT and RIGHT are the rows of its
    children, -1 in a leaf.
    """
    order: list[np.ndarray] = []
    spans: list[list[int]] = []

    def add(tree, start: int) -> int:
        number = len(spans)
        spans.append([start, start, -1, -1])
        if isinstance(tree, tuple):
            left = add(tree[0], start)
            right = add(tree[1], spans[left][STOP])
            spans[number] = [start, spans[right][STOP], left, right]
        else:
            order.append(tree)
            spans[number][STOP] = start + len(tree)
        return number

    exact = points.astype(np.float64)
    add(_tree(exact, np.arange(len(points))), 0)
    rows = np.concatenate(order)
    span = np.array(spans, np.float64)
    start, size = span[:, START].astype(int), (span[:, STOP] - span[:, START]).astype(int)
    sums = np.concatenate([np.zeros((1, points.shape[1])), exact[rows].cumsum(0)])
    total = sums[start + size] - sums[start]
    apart = _length(exact[rows][ranges(start, size)] - np.repeat(total / size[:, None], size, axis=0))
    radius = np.maximum.reduceat(apart, np.cumsum(size) - size)
    return np.column_stack([span, radius, total]), rows


def nearest_entries(balls: np.ndarray, points: np.ndarray, entries: np.ndarray):
    """Which entry is nearest to every point, ties to the first: by whole balls where possible.

    ``points`` are in the balls' order. Returns the balls that one entry owns, their entries, the
    points of all others, and the entries of these.
    """
    size = balls[:, STOP] - balls[:, START]
    center = balls[:, SUM:] / size[:, None]
    between = _length((entries[:, None] - entries).astype(np.float64))
    front, allowed = np.zeros(1, np.int64), np.ones((1, len(entries)), bool)
    owned, owners, loose = [], [], []
    while len(front):
        distance = ((center[front][:, None] - entries) ** 2).sum(-1)
        best = np.where(allowed, distance, np.inf).argmin(1)
        lead = distance - distance[np.arange(len(front)), best][:, None]
        # Past the plane midway between two entries, the farther one is nearest to no point. The
        # margin outweighs rounding, so that ties are always left to the exact comparison.
        reach = 2 * balls[front, RADIUS][:, None] * between[best]
        allowed &= lead <= reach + 1e-6 * (1 + distance + reach)
        sole = allowed.sum(1) == 1
        owned.append(front[sole])
        owners.append(best[sole])
        leaf = balls[front, LEFT] < 0
        ends = front[leaf & ~sole]
        loose.append(ranges(balls[ends, START].astype(np.int64), size[ends].astype(np.int64)))
        inner = ~leaf & ~sole
        front = balls[front[inner]][:, [LEFT, RIGHT]].T.ravel().astype(np.int64)
        allowed = np.tile(allowed[inner], (2, 1))
    rest = np.concatenate(loose)
    exact = ((points[rest].astype(np.int64)[:, None] - entries) ** 2).sum(-1)
    return np.concatenate(owned), np.concatenate(owners), rest, exact.argmin(1)


def _read_block(block: dict, part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Balls, points in their order, and that order, of one part position."""
    n = len(block["rows"])
    order = np.frombuffer(block["orders"][part].as_buffer(), np.int32)
    points = np.frombuffer(block["points"][part].as_buffer(), np.int32).reshape(n, -1)
    balls = np.frombuffer(block["balls"][part].as_buffer(), np.float64).reshape(-1, SUM + points.shape[1])
    return balls, points, order


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].values for name in batch.schema.names}


def _stored_trees(rows: DataFrame, parts: int, dims: int, scale: int) -> DataFrame:
    """Blocks of rows with a tree for each part position, written to the shared folder."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                some = batch.slice(at, BLOCK_ROWS)
                vectors = scaled(some.column("vector"), scale, dims)
                found: dict[str, list[bytes]] = {"orders": [], "points": [], "balls": []}
                for points in np.split(vectors, parts, axis=1):
                    balls, order = build_balls(points)
                    found["orders"].append(order.astype(np.int32).tobytes())
                    found["points"].append(points[order].astype(np.int32).tobytes())
                    found["balls"].append(balls.tobytes())
                kept = pa.ListArray.from_arrays(pa.array([0, some.num_rows], pa.int32()), some.column("row"))
                yield pa.RecordBatch.from_arrays(
                    [kept, *(pa.array([x], pa.list_(pa.binary())) for x in found.values())],
                    ["rows", *found])

    schema = T.StructType([T.StructField("rows", T.ArrayType(rows.schema["row"].dataType))])
    for name in ("orders", "points", "balls"):
        schema.add(name, T.ArrayType(T.BinaryType()))
    path = run_dir(rows.sparkSession, "part-trees")
    rows.mapInArrow(build, schema).write.parquet(path)
    return rows.sparkSession.read.schema(schema).parquet(path)


def _refined(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the points nearest to them."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the points.
        total = np.zeros((parts, entries, width + 1), np.int64)
        for block in _blocks(batches):
            for part in range(parts):
                balls, points, _ = _read_block(block, part)
                owned, owner, rest, entry = nearest_entries(balls, points, codebooks[part])
                sums = np.column_stack([balls[owned, SUM:], balls[owned, STOP] - balls[owned, START]])
                np.add.at(total[part], owner, sums.astype(np.int64))
                np.add.at(total[part], (entry, slice(width)), points[rest])
                total[part, :, width] += np.bincount(entry, minlength=entries)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "total": total.ravel()})

    found = blocks.mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))
    total = np.zeros(parts * entries * (width + 1), np.int64)
    for cell, value in found.collect():
        total[cell] = value
    total = total.reshape(parts, entries, width + 1)
    n = total[:, :, width:]
    return np.where(n > 0, total[:, :, :width] // np.maximum(n, 1), codebooks)


def compress(df: DataFrame, id_col: str, vector_col: str, parts: int = 8, entries: int = 16,
             rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks they refer to.

    Components become ``floor(scale * x)``, within +-2**27. Vectors are cut into ``parts`` equal
    parts; each position's codebook starts with that part of the ``entries`` (at most 256) vectors
    of smallest id and is refined ``rounds`` times; an entry nearest to nothing stays as it is.

    Returns a DataFrame of ``row`` (all columns but the vector), ``code`` (a byte per part) and
    ``error`` (squared distances, summed over the parts), and the codebooks as an array of part,
    entry and position. Rows whose vector is NULL or holds NULL or non-finite components take no
    part. A NULL id comes last; equal ids come in the order of their vectors; repeated rows count as
    often as they occur. Vectors shorter than the longest, or than a multiple of ``parts``, end in
    zeros.
    """
    rest = [c for c in df.columns if c != vector_col]
    rows = df.filter(usable(F.col(vector_col))).select(F.struct(*rest).alias("row"),
                                                       F.col(vector_col).alias("vector"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    dims = -(-longest // parts) * parts
    first = (rows.select(F.col(f"row.`{id_col}`").alias("id"), "vector")
             .orderBy(F.asc_nulls_last("id"), "vector").limit(entries).toArrow())
    codebooks = scaled(first.column("vector"), scale, dims).reshape(-1, parts, dims // parts).swapaxes(0, 1)
    blocks = _stored_trees(rows, parts, dims, scale)
    for _ in range(rounds if codebooks.size else 0):
        codebooks = _refined(blocks, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            code = np.zeros((len(block["rows"]), parts), np.uint8)
            error = np.zeros(len(code), np.int64)
            for part in range(parts):
                balls, points, order = _read_block(block, part)
                owned, owner, left, entry = nearest_entries(balls, points, codebooks[part])
                chosen = np.zeros(len(code), np.int64)
                size = (balls[owned, STOP] - balls[owned, START]).astype(np.int64)
                chosen[ranges(balls[owned, START].astype(np.int64), size)] = np.repeat(owner, size)
                chosen[left] = entry
                code[order, part] = chosen
                error[order] += ((points - codebooks[part][chosen]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays(
                [block["rows"], pa.array(map(bytes, code), pa.binary()), pa.array(error)],
                ["row", "code", "error"])

    schema = T.StructType([rows.schema["row"]]).add("code", "binary").add("error", "long")
    return blocks.mapInArrow(encode, schema), codebooks
