"""Load embedding networks, and serialize and deserialize small model parameter matrices."""

from collections.abc import Sequence
from itertools import groupby
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pixeltwin.functions.networks import DenseNetwork, OnnxNetwork, RankingNetwork
from pixeltwin.functions.vectors import matrix_to_list_array, as_matrix
from pixeltwin.sources.snapshots import Snapshot

# Networks are collected to the driver and sent to every executor, so larger ones are rejected.
MAX_UNITS = 100_000
MAX_MODEL_BYTES = 512 << 20

Network = DenseNetwork | RankingNetwork | OnnxNetwork
NetworkSource = Network | DataFrame | str


def matrix_to_df(
    spark: SparkSession,
    matrix: np.ndarray,
    key_col: str,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Convert a matrix to ``(key_col, vector)`` rows, keyed by ``names`` if given and by row index otherwise."""
    keys = (
        pa.array(range(len(matrix)), pa.int32())
        if names is None
        else pa.array(names, pa.string())
    )
    return spark.createDataFrame(
        pa.table(
            {key_col: keys, "vector": matrix_to_list_array(matrix.astype(np.float64))}
        )
    ).coalesce(1)


def read_matrix(snapshot: Snapshot, name: str) -> tuple[list, np.ndarray]:
    """Return the keys and matrix from a snapshot table built with ``matrix_to_df``."""
    table = snapshot.read(name).toArrow()
    table = table.sort_by(table.column_names[0])
    return table[0].to_pylist(), as_matrix(table["vector"])


def build_dense_network(weights_df: DataFrame) -> DenseNetwork:
    """Build a dense network from ``(unit_id, layer_no, bias, weights)`` rows, validating the layer shapes."""
    units = (
        weights_df.select("layer_no", "unit_id", "bias", "weights")
        .limit(MAX_UNITS + 1)
        .collect()
    )
    if not 0 < len(units) <= MAX_UNITS:
        raise ValueError(f"a network needs between 1 and {MAX_UNITS} units")
    layers, n_inputs = [], None
    for layer_no, layer in groupby(
        sorted(units, key=lambda unit: unit[:2]), key=lambda unit: unit.layer_no
    ):
        layer = list(layer)
        n_inputs = n_inputs or isqrt(len(layer[0].weights or ())) ** 2
        if not n_inputs or any(len(unit.weights or ()) != n_inputs for unit in layer):
            raise ValueError(f"the weights of layer {layer_no} do not match its inputs")
        matrix = np.array([unit.weights for unit in layer], np.float64).T
        biases = np.array([unit.bias for unit in layer], np.float64)
        if not (np.isfinite(matrix).all() and np.isfinite(biases).all()):
            raise ValueError(f"layer {layer_no} has missing or non-finite numbers")
        layers.append((matrix, biases))
        n_inputs = len(layer)
    return DenseNetwork(isqrt(len(layers[0][0])), layers)


def _load_onnx_network(
    model_df: DataFrame, size_expr: str, content_col: str
) -> OnnxNetwork:
    if (n_bytes := model_df.selectExpr(size_expr).first()[0]) > MAX_MODEL_BYTES:
        raise ValueError(
            f"a network of {n_bytes} bytes is too large to send to every executor"
        )
    return OnnxNetwork(
        model_df.sparkSession.sparkContext.broadcast(
            bytes(model_df.select(content_col).first()[0])
        )
    )


def load_latest_network(models_df: DataFrame) -> tuple[int, OnnxNetwork]:
    """Return the highest ``model_id`` and the ONNX network loaded from its ``model_bytes``."""
    if (model_id := models_df.selectExpr("max(model_id)").first()[0]) is None:
        raise ValueError("the table holds no network")
    return model_id, _load_onnx_network(
        models_df.filter(models_df.model_id == model_id),
        "length(model_bytes)",
        "model_bytes",
    )


def load_network(spark: SparkSession, source: NetworkSource) -> Network:
    """Load an ``.onnx`` file, a table of ONNX models or dense weights, or the output of ``train_ranking_network``."""
    if isinstance(source, Network):
        return source
    if isinstance(source, DataFrame):
        return (
            load_latest_network(source)[1]
            if "model_bytes" in source.columns
            else build_dense_network(source)
        )
    source = str(source).rstrip("/")
    if source.endswith(".parquet"):
        return load_network(spark, spark.read.parquet(source))
    if source.endswith(".onnx"):
        return _load_onnx_network(
            spark.read.format("binaryFile").load(source), "length", "content"
        )
    _, weights = read_matrix(
        Snapshot.load(spark, source, model="ranking_network"), "weights"
    )
    return RankingNetwork(weights[0].astype(np.float32))
