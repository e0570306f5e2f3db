import numpy as np
import pyarrow as pa

from pixeltwin.operators.neighbours import _route_to_cells


def test_routing_to_many_cells_emits_small_batches(spark, monkeypatch):
    df = spark.range(500).selectExpr("id", "array_repeat(double(id), 48) AS embedding")
    input_batches = df.toArrow().combine_chunks().to_batches()
    monkeypatch.setattr(
        type(df), "mapInArrow", lambda _, func, schema: list(func(input_batches))
    )
    output_batches = _route_to_cells(
        df, lambda batch, _: [np.divmod(np.arange(100 * len(batch)), 100)]
    )
    assert max(batch.nbytes for batch in output_batches) < 4 << 20
    routed = pa.Table.from_batches(output_batches)
    assert np.array_equal(
        100 * routed["id"].to_numpy() + routed["cell"].to_numpy(), np.arange(50_000)
    )
