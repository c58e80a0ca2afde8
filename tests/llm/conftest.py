from collections.abc import Iterator

import pytest

from tests.builders import LARGE_DATA_CONF, session_settings
from txwatch.llm.matching import FAN_OUT, RECORDS_PER_BUCKET


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    """Force the large-corpus code paths: batching, multi-stage fan-out and no broadcast joins."""
    with session_settings(
        spark, LARGE_DATA_CONF | {RECORDS_PER_BUCKET: "3000", FAN_OUT: "6"}
    ):
        yield
