"""Size limits may change the execution strategy but must not change results."""

import pytest
from steadyk.session import release_driver_memory
from tests.brute_force import assert_same_rows


def test_session_is_usable_after_releasing_driver_memory(spark):
    assert release_driver_memory(spark) in (True, False) and spark.range(3).count() == 3
