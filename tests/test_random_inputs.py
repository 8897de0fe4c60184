import os
import tempfile
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlens.plans import expected_sql, orders
from tests.compare import duckdb_rows

# Made-up text drawn from the characters that matter to the parsers.
PIECES = st.sampled_from([" ", "\t", "\u00a0", "\u3000", ",", ".", "-", "+", "e", "0", "1", "7",
                          "12", "3.5", "mi", "NW", "Reno", "Lake", "in", "TX", "", "  ", ":",
                          "2025-04-01", "T", "06:07:08", ".5", "2025-13-01", "24:00:00"])
TEXT = st.lists(PIECES, max_size=12).map("".join)
SETTINGS = settings(max_examples=5, deadline=None, derandomize=True,
                    suppress_health_check=list(HealthCheck))


def _same(spark, df, folder, name):
    _, expected = duckdb_rows(folder, expected_sql(name))
    assert Counter(tuple(r) for r in df.collect()) == Counter(tuple(r) for r in expected)


@SETTINGS
@given(st.lists(st.tuples(TEXT, TEXT, TEXT), min_size=50, max_size=200))
def test_order_typing_agrees_with_sql(spark, cells):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, a, b, b, c, "x", "OPEN", a, c, "ROAD", None, "W") for i, (a, b, c) in enumerate(cells)]
    schema = ("row_id bigint, OrderNumber string, CreatedDate string, EarliestDeliverDate string, "
              "latestdeliverydate string, EnteredBy string, OrderStatus string, Quantity string, "
              "Weight string, BikeType string, Comment string, Warehouse string")
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, "raw_orders.parquet"))
    _same(spark, orders.order_records_job(spark, folder), folder, "order_records")
    _same(spark, orders.order_conversion_errors_job(spark, folder), folder, "order_conversion_errors")


# Made-up reply bodies: JSON fragments that are valid, truncated or padded.
BODY_PIECES = st.sampled_from(['{', '}', '[', ']', '"message"', '"Message"', '"id"', ':', ',',
                               '1', '-0', '1.5e3', 'null', 'true', '"x\\\\u00e9"', ' ', '\n',
                               '\t', 'NaN', "'a'", '{"message":null}', '[{"id":1}]', '{}',
                               '[]', '<html>', ' '])
BODY = st.lists(BODY_PIECES, max_size=10).map("".join)
