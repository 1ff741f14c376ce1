from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from aisleflow.llm.chunks import CHUNK_BYTES_SETTING
from aisleflow.llm.counting import BUCKET_KEYS_SETTING
from aisleflow.llm.jaccard import TILE_WEIGHT_SETTING
from aisleflow.operators.joins import BROADCAST_BYTES_SETTING
from aisleflow.session import default_settings
from tests.llm.support import write_edge_case_corpus
from tests.support import get_archive_path


@pytest.fixture(scope="session")
def corpus() -> str:
    return get_archive_path("sf0.01")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd-corpus"))


@pytest.fixture(params=["corpus", "odd_corpus"])
def any_corpus(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Simulate large input by forcing many chunks, buckets and tiles and disabling lookup broadcasts."""
    settings = {
        CHUNK_BYTES_SETTING: "3000",
        BUCKET_KEYS_SETTING: "2000",
        TILE_WEIGHT_SETTING: "20000",
        BROADCAST_BYTES_SETTING: "-1",
    }
    with default_settings(spark, settings):
        yield
