import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import make_edge_case_rows, write_dataset


@pytest.fixture(scope="session")
def sample_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def mixed_dir(sample_dir, tmp_path_factory) -> str:
    """Dataset directory containing the sample documents followed by edge-case documents."""
    rows = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .select(["doc_id", "text", "lang", "source"])
        .to_pylist()
    )
    return write_dataset(
        tmp_path_factory.mktemp("mixed"),
        [tuple(row.values()) for row in rows] + make_edge_case_rows(),
    )


@pytest.fixture(scope="session")
def mixed_texts(mixed_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{mixed_dir}/documents.parquet").to_pylist()
    }
