"""Fixture that forces the corpus operators to use their large-input plans."""

from collections.abc import Iterator

import pytest

from tests.llm.support import DISTRIBUTED_CONF
from venuelens.session import settings


@pytest.fixture(params=["compact", "spread-out"])
def any_layout(request, spark) -> Iterator[None]:
    """Run a test twice: with default thresholds, and with ones that force large-input plans."""
    with settings(spark, DISTRIBUTED_CONF if request.param == "spread-out" else {}):
        yield
