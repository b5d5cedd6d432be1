"""Exact search for the largest inner products.

Vectors are processed in blocks of descending length. After a rotation by the
singular vectors of all data, the first coordinates carry most of an inner
product, and the Cauchy-Schwarz inequality bounds the rest by the lengths of
what is left. A query skips every block, and every vector, whose bound is below
the k-th best product it is known to reach.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.batches import filesystem, stored
from marketframe.session import fresh_work_path

BLOCK = "top double, ids binary, vectors binary"


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), "f8").reshape(len(column), -1)


def rotation(vectors: DataFrame) -> np.ndarray:
    """Singular vectors of all ``vector`` rows, the strongest first, from sums of products of coordinates."""

    def run(batches):
        total = 0
        for batch in batches:
            x = _matrix(batch.column(0))
            total = total + x.T @ x
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "n"])

    rows = vectors.select("vector").mapInArrow(run, "place long, n double").groupBy("place").sum("n").collect()
    sums = np.zeros(len(rows))
    for place, n in rows:
        sums[place] = n
    size = int(len(rows) ** 0.5)
    return np.linalg.eigh(sums.reshape(size, size))[1][:, ::-1]


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors of similar length packed into rows of binary matrices."""

    def run(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, rows):
                part = batch.slice(i, rows)
                ids, x = np.array(part.column("vec_id").to_pylist(), "i8"), _matrix(part.column("vector"))
                top = float(np.sqrt((x * x).sum(axis=1).max()))
                yield pa.RecordBatch.from_pylist([{"top": top, "ids": ids.tobytes(), "vectors": x.tobytes()}])

    order = [F.desc("length"), F.xxhash64("vec_id")]  # equal vectors may fill several partitions
    return vectors.repartitionByRange(*order).sortWithinPartitions(*order).select("vec_id", "vector").mapInArrow(run, BLOCK)


def _best(queries: dict, candidates: dict, turn: np.ndarray, k: int, head: int, known: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """The ``k`` best candidates of a block for each query of a block: query id, candidate id, product.

    ``known`` holds a product that each query reaches at least ``k`` times. The
    fourth result is the same after this block, by query.
    """
    q, c = (np.frombuffer(b["vectors"]).reshape(-1, len(turn)) for b in (queries, candidates))
    q_ids, c_ids = (np.frombuffer(b["ids"], "i8") for b in (queries, candidates))
    floor = np.full(len(q), -np.inf) if known is None else known.copy()
    q_turned, c_turned = q @ turn, c @ turn
    q_rest, c_rest = (np.sqrt((x[:, head:] ** 2).sum(axis=1)) for x in (q_turned, c_turned))
    lengths, slack = np.sqrt((q * q).sum(axis=1)), 1e-6
    out: list[tuple[np.ndarray, ...]] = []
    for i in range(0, len(c), 512):
        live = np.nonzero(lengths * np.sqrt((c[i : i + 512] ** 2).sum(axis=1).max()) * (1 + slack) + slack >= floor)[0]
        if not len(live):
            continue
        part = slice(i, i + 512)
        bound = q_turned[live, :head] @ c_turned[part, :head].T + np.outer(q_rest[live], c_rest[part])
        row, col = np.nonzero(bound + slack * (1 + np.abs(bound)) >= floor[live, None])
        row, col = live[row], col + i
        keep = q_ids[row] != c_ids[col]
        row, col = row[keep], col[keep]
        product = np.einsum("ij,ij->i", q[row], c[col])
        if out:
            row, col, product = (np.concatenate(x) for x in zip(out[-1], (row, col, product), strict=True))
        order = np.lexsort((c_ids[col], -product, row))
        row, col, product = row[order], col[order], product[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        at_k = place == k - 1
        floor[row[at_k]] = np.maximum(floor[row[at_k]], product[at_k])
        out = [tuple(x[place < k] for x in (row, col, product))]
    row, col, product = out[-1] if out else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    return q_ids[row], c_ids[col], product, floor


def largest_products(vectors: DataFrame, queries: str, k: int = 5, rows: int = 4096, head: int = 16) -> DataFrame:
    """The ``k`` candidates with the largest inner product with each query.

    ``vectors`` has ``vec_id`` (unique long) and ``vector`` (array of double);
    ``queries`` is SQL that is true for the rows to search for. Candidates are
    all rows but the query itself. Returns ``query_id``, ``rank``, ``vec_id``
    and ``score``; ties go to the smaller ``vec_id``. Vectors that are null,
    empty or hold a null, NaN or infinity take no part. All vectors must have
    the same number of coordinates.
    """
    spark = vectors.sparkSession
    usable = "size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    vectors = stored(vectors.where(usable).selectExpr("vec_id", "vector", "sqrt(aggregate(vector, 0D, (s, x) -> s + x * x)) length"), "vectors")
    turn = rotation(vectors)
    if not len(turn):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    candidates = stored(_blocks(vectors, rows), "candidate-blocks")
    longest = candidates.orderBy("top", ascending=False).first().asDict()  # at most ``rows`` vectors

    def reach(batches):
        """Search the longest vectors first: they give each query a product to beat."""
        for batch in batches:
            for block in batch.to_pylist():
                floor = _best(block, longest, turn, k, head)[3]
                yield pa.RecordBatch.from_pylist([block | {"floor": floor.tobytes()}])

    folder = fresh_work_path(spark, "query-blocks")
    _blocks(vectors.where(queries), rows).mapInArrow(reach, f"{BLOCK}, floor binary").write.parquet(folder)

    def search(batches):
        """Each task reads the blocks of queries one at a time from the shared folder."""
        files, root = filesystem(folder)
        names = [f.path for f in files.get_file_info(fs.FileSelector(root)) if f.path.endswith(".parquet")]
        for batch in batches:
            for block in batch.to_pylist():
                for name in names:
                    for asked in pq.ParquetFile(name, filesystem=files).iter_batches(1):
                        for row in asked.to_pylist():
                            q, c, score, _ = _best(row, block, turn, k, head, np.frombuffer(row["floor"]))
                            yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(c), pa.array(score)], names=["query_id", "vec_id", "score"])

    found = candidates.mapInArrow(search, "query_id long, vec_id long, score double")
    return found.selectExpr("query_id", "row_number() over (partition by query_id order by score desc, vec_id) rank", "vec_id", "score").where(f"rank <= {k}")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows by inner product for every fiftieth embedding, in whole 1/256 steps."""
    scaled = spark.read.parquet(f"{data_dir}/embeddings.parquet").selectExpr(
        "vec_id", "transform(embedding, x -> if(isnan(x) or abs(x) = float('infinity'), null, cast(floor(256 * cast(x as double)) as double))) vector")
    return largest_products(scaled, "vec_id % 50 = 0").selectExpr("query_id", "rank", "vec_id", "cast(score as bigint) score")
