"""Near-duplicate vectors by sorted projection passes.

Each pass hashes every vector with random hyperplanes, orders all vectors by the
concatenated hashes and compares each with a bounded window of neighbours in that order.
Pairs that reach the cosine are joined across passes into components. The number of passes
grows with the table, so that the share of pairs found does not fall.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.components import components
from gridlens.llm.groups import UNIT, in_units, sized, spanning_links, units
from gridlens.llm.storage import stored

#: Hyperplanes per pass; their signs, most significant first, are the sort code.
PLANES = 48
#: Consecutive vectors compared with each other in one unit of work.
RUN = 768


def _cosines(vectors: pd.Series) -> np.ndarray:
    """Pairwise cosines in double precision; vectors of different lengths get -1."""
    lengths = vectors.map(len).to_numpy()
    out = np.full((len(vectors), len(vectors)), -1.0)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = _unit_rows(vectors.to_numpy()[rows])
        out[np.ix_(rows, rows)] = matrix @ matrix.T
    return out


def _unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Vectors of one length as rows of norm 1, in double precision."""
    matrix = np.stack(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # squares of extreme values stay finite
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _centres(vectors: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """Per vector length, the number of vectors and the mean of their directions."""
    def add(frames):
        sums: dict[int, list] = {}
        for frame in frames:
            lengths = frame["embedding"].map(len).to_numpy()
            for length in np.unique(lengths):
                rows = _unit_rows(frame["embedding"].to_numpy()[lengths == length])
                into = sums.setdefault(int(length), [0, np.zeros(length)])
                into[0] += len(rows)
                into[1] += rows.sum(axis=0)
        yield pd.DataFrame([(k, n, total.tolist()) for k, (n, total) in sums.items()], columns=["length", "n", "total"])

    sums = (vectors.select("embedding").mapInPandas(add, "length int, n long, total array<double>")
            .select("length", "n", F.posexplode("total").alias("place", "x"))
            .groupBy("length", "place").agg(F.sum("n").alias("n"), F.sum("x").alias("x")).toPandas())
    return {int(k): (int(rows["n"].iloc[0]), (rows["x"] / rows["n"]).to_numpy())
            for k, rows in sums.sort_values("place").groupby("length")}


def passes_needed(n: int, cosine: float, recall: float, window: int, common: float = 0.0) -> int:
    """Passes that find a pair at `cosine` among `n` evenly spread vectors with a chance of `recall`.

    `common` is the squared norm of the vectors' mean direction. Hashing leaves that part out,
    which lowers the cosine of the rest.
    """
    left = min(1.0, max(0.0, (cosine - common) / max(1 - common, 1e-9)))
    same_sign = 1 - math.acos(left) / math.pi
    near = same_sign ** max(0.0, math.log2(max(n, 1) / (2 * window)))  # equal signs that bring two vectors into reach
    return 1 if near >= recall else math.ceil(math.log(1 - recall) / math.log(1 - near))


def _sort_codes(passes: int, seed: int, centres: dict[int, np.ndarray]):
    @F.pandas_udf("array<long>")
    def codes(vectors: pd.Series) -> pd.Series:
        out = np.empty((len(vectors), passes), dtype=np.int64)
        lengths = vectors.map(len).to_numpy()
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            matrix = _unit_rows(vectors.to_numpy()[rows]) - centres[int(length)]
            random = np.random.default_rng([seed, int(length)])
            for turn in range(passes):
                above = matrix @ random.standard_normal((length, PLANES)) > 0
                out[rows, turn] = above @ (np.int64(1) << np.arange(PLANES - 1, -1, -1, dtype=np.int64))
        return pd.Series(list(out))

    return codes


def _ranked(codes: DataFrame) -> DataFrame:
    """Add `rank`, the place of each row in the order by turn, code and item, without one task seeing all rows."""
    spread = (codes.repartitionByRange("turn", "code", "item").sortWithinPartitions("turn", "code", "item")
              .withColumn("_place", F.monotonically_increasing_id()))
    placed = stored(spread.select("item", F.shiftright("_place", 33).alias("part"),
                                  F.col("_place").bitwiseAND((1 << 33) - 1).alias("place")), "sorted-codes")
    before = (placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))  # one row per partition
              .withColumn("before", F.sum("n").over(Window.orderBy("part")) - F.col("n")))
    return placed.join(before, "part").select("item", (F.col("before") + F.col("place")).alias("rank"))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, passes: int = 12, window: int = 256,
                           seed: int = 7, recall: float = 0.99, exact: bool = False) -> DataFrame:
    """Links and component of every row of `vectors` (columns `vec_id`, `embedding`).

    Returns `vec_id`, `n_links` (other rows whose vector reaches `cosine`), `component_id`
    (smallest vec_id reachable by links, itself included) and `kept` (whether that is its
    own). Vectors that are null, empty, zero, or hold a null, NaN or infinite component link
    with nothing. Repeated vectors are compared once and count as linked with each other.

    Each pass compares a vector with at least the next `window` ones in its order. There are
    at least `passes`, and as many as find a pair just at `cosine` with a chance of `recall`
    among evenly spread vectors. With `exact`, all pairs are compared instead, in blocks: nothing is
    missed, and the work grows with the square of the table. Either way, links inside a
    component are counted between all its members, so a dense component has no limit
    on links.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = stored(vectors.where(usable).groupBy("embedding")
                      .agg(F.min("vec_id").alias("item"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")

    found = _centres(distinct)
    n = sum(count for count, _ in found.values())
    needed = max((passes_needed(n, cosine, recall, window, float(mean @ mean)) for _, mean in found.values()), default=1)
    centres = {length: mean for length, (_, mean) in found.items()}
    codes = distinct.select("item", F.posexplode(_sort_codes(max(passes, needed), seed, centres)("embedding")).alias("turn", "code"))
    run = F.floor(F.col("rank") / RUN)
    # the first `window` of a run are also compared with the run before it
    runs = F.when((F.col("rank") % RUN < window) & (run > 0), F.array(run, run - 1)).otherwise(F.array(run))
    if exact:
        keys = UNIT
        neighbours = in_units(distinct.select(F.lit(0).alias("group"), F.lit(n).alias("n"), "item", "embedding"), "item")
    else:
        keys = ["run"]
        neighbours = (_ranked(codes).select("item", F.explode(runs).alias("run"))
                      .join(distinct.select("item", "embedding"), "item")
                      .repartition("run").sortWithinPartitions("run"))

    def compare(frames):
        for near in units(frames, keys):
            yield spanning_links(near["item"].to_numpy(), _cosines(near["embedding"]) >= cosine)

    linked_items = components(neighbours.select(*keys, "item", "embedding").mapInPandas(compare, "a long, b long"))
    roots = stored(sized(linked_items.withColumnRenamed("root", "group")), "vector-components")
    members = distinct.join(roots, F.col("item") == F.col("node"))

    def count(frames):
        for unit in units(frames):
            linked = _cosines(unit["embedding"]) >= cosine
            np.fill_diagonal(linked, False)
            block = unit["block"].to_numpy()
            if unit["low"].iloc[0] != unit["high"].iloc[0]:
                linked &= block[:, None] != block
            yield pd.DataFrame({"item": unit["item"], "others": linked @ unit["copies"].to_numpy()})

    others = (in_units(members, "item").select(*UNIT, "block", "item", "copies", "embedding")
              .mapInPandas(count, "item long, others long").groupBy("item").agg(F.sum("others").alias("others")))
    classes = (distinct.join(others, "item", "left").join(roots, F.col("item") == F.col("node"), "left")
               .select("embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                       F.coalesce("group", "item").alias("root")))
    component = F.coalesce("root", "vec_id")
    return (vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
            .join(classes, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    component.eqNullSafe(F.col("vec_id")).alias("kept")))
