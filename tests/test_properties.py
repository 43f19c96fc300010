"""Property checks on generated text (hypothesis)."""

from __future__ import annotations

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from trendlake.schemas import LANDING_COLUMNS
from trendlake.sinks.landing_csv import read_landing_csv, write_landing_csv

TEXT = st.text(alphabet=st.characters(blacklist_categories=["Cs"], blacklist_characters=["\x00"]), max_size=40)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.lists(TEXT.filter(lambda s: s != "" and "\n" not in s), min_size=16, max_size=16), min_size=1, max_size=5))
def test_cleaned_text_survives_landing_csv(spark, rows):
    data = [tuple(r) + ("us",) for r in rows]
    df = spark.createDataFrame(data, ", ".join(f"{c} string" for c in [*LANDING_COLUMNS, "region"]))
    path = os.path.join(tempfile.mkdtemp(prefix="trendlake-prop-"), "landing")
    write_landing_csv(df, path)
    back = sorted(tuple(r) for r in read_landing_csv(spark, path).collect())
    assert back == sorted(data)
