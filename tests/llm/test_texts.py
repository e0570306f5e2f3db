import pyarrow as pa

from pixeltwin.llm.texts import BATCH_BYTES_CONFIG_KEY, limit_arrow_batches


def test_limit_arrow_batches_caps_batch_size_without_dropping_rows(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})
            for batch in batches
        )

    limit_arrow_batches(session := spark.newSession(), 100_000)
    texts = session.range(0, 500, numPartitions=1).selectExpr(
        "rpad(string(id), 10000, 'x') AS text"
    )
    batches = texts.mapInArrow(measure_batches, "n_rows long, n_bytes long").collect()
    assert (
        sum(batch.n_rows for batch in batches) == 500
        and max(batch.n_bytes for batch in batches) < 120_000
    )


def test_limit_arrow_batches_preserves_existing_session_config(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "32m")
    limit_arrow_batches(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "32m"
