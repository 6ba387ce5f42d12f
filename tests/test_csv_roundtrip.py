"""Unloading to CSV and reading back through the stage parser returns exactly the same rows."""

import tempfile
from collections import Counter
from datetime import date, datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerloom.schemas import RAW_CUSTOMERS
from ledgerloom.sources import extract

# made up for the test: text with every character the CSV rules treat specially
text = st.one_of(st.none(), st.text(alphabet=' ,"\n\t\\Nabé云', max_size=10))
stamps = st.one_of(st.none(), st.datetimes(min_value=datetime(1990, 1, 1), max_value=datetime(2030, 12, 31)))
rows = st.lists(
    st.tuples(
        st.integers(-(2**63), 2**63 - 1),
        text, text, text, text,
        st.one_of(st.none(), st.dates(min_value=date(1990, 1, 1), max_value=date(2030, 12, 31))),
        text, stamps, stamps,
    ),
    min_size=1,
    max_size=12,
)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_round_trip_is_exact(spark, values):
    df = spark.createDataFrame(values, RAW_CUSTOMERS)
    path = f"{tempfile.mkdtemp(prefix='ledgerloom-csv-', dir='/tmp')}/stage"
    back = extract.round_trip(spark, df, path, "customers", date(2025, 8, 1))
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in df.collect())
