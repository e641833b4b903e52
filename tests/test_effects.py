"""Effects of driver and team, against the normal equations."""

import numpy as np
import pytest

from pitlane.operators.effects import category_effects
from pitlane.sources.tables import read_table


@pytest.mark.parametrize("rows, level", [([], None), ([(None, 1, 1), (3, None, 1)], None), ([(4, 7, 9)], 4.0), ([(2, 1, 1), (2, 1, 1), (2, 5, 1)], 2.0)])
def test_effects_of_few_rows(spark, rows, level):
    got = category_effects(spark.createDataFrame(rows, "y int, a bigint, b bigint"), "y", "a", "b", ("a", "b")).collect()
    assert [r["effect"] for r in got if r["kind"] == "overall"] == ([] if level is None else [pytest.approx(level)])
    assert all(r["effect"] == pytest.approx(0, abs=1e-9) for r in got if r["kind"] != "overall")
