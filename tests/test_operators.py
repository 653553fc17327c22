import pytest
from pyspark.sql.functions import asc, col, desc, lit

from tests.support.compare import assert_same_rows
from tillroll.operators import aggregates, cleaning, joins, ranking, reshape
from tillroll.schemas import SchemaError


@pytest.fixture
def column_of(spark):
    return lambda dtype, *values: spark.createDataFrame(
        [(value,) for value in values], f"x {dtype}"
    )


def values(df, column="x"):
    return [row[column] for row in df.collect()]


def test_set_constant_overwrites_all_values_and_fill_missing_only_nulls(column_of):
    regions = column_of("string", "West", None, "")
    assert values(cleaning.set_constant(regions, "x", "Central")) == ["Central"] * 3
    assert values(cleaning.fill_missing(regions, "x", "Central")) == [
        "West",
        "Central",
        "",
    ]


def test_null_to_zero_preserves_data_type(column_of):
    filled = cleaning.null_to_zero(column_of("double", None, 0.5), "x")
    assert (values(filled), filled.dtypes) == ([0, 0.5], [("x", "double")])


@pytest.mark.usefixtures("either_ansi_mode")
def test_cast_columns_returns_null_for_invalid_values(column_of):
    result = cleaning.cast_columns(
        column_of("string", "12.5", "USD 5", ""), {"x": "double"}
    )
    assert values(result) == [12.5, None, None]


def test_empty_string_is_not_treated_as_null(column_of):
    reasons = column_of("string", "", None)
    assert values(cleaning.require_not_null(reasons, ["x"])) == [""]
    assert values(cleaning.presence_label(reasons, "x", "Returned?"), "Returned?") == [
        "Yes",
        "No",
    ]
    assert values(cleaning.presence_flag(reasons, "x", "x")) == [True, False]


def test_exclude_range_is_inclusive_and_drops_nulls(column_of):
    discounts = column_of("double", 16.5, 17.0, 17.5, 18.0, 18.5, None)
    assert values(cleaning.exclude_range(discounts, "x", 17, 18)) == [16.5, 18.5]


def test_map_values_requires_exact_case_sensitive_match(column_of):
    states = column_of("string", "Ohio", "ohio", "Ohio ", None)
    assert values(cleaning.map_values(states, "x", {"Ohio": "OH"})) == [
        "OH",
        "ohio",
        "Ohio ",
        None,
    ]
    assert values(cleaning.map_values(states, "x", {})) == values(states)


def test_drop_and_rename_ignore_missing_columns(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS `b.c`")
    assert cleaning.drop_columns(df, ["a", "z"]).columns == ["b.c"]
    assert cleaning.rename_columns(df, {"a": "d", "z": "y"}).columns == ["d", "b.c"]
    assert cleaning.move_columns_to_front(df, ["b.c"]).columns == ["b.c", "a"]
    with pytest.raises(SchemaError, match="b.c"):
        cleaning.rename_columns(df, {"a": "B.C"})


def test_only_union_by_name_aligns_reordered_columns(spark):
    west = spark.sql("SELECT 'West' AS region, 'Utah' AS state")
    south = spark.sql("SELECT 'Ohio' AS state, 'South' AS region")
    feeds = [west, south, west]
    west_rows = [("West", "Utah")] * 2
    assert_same_rows(reshape.union_by_name(feeds), [*west_rows, ("South", "Ohio")])
    assert_same_rows(reshape.union_by_position(feeds), [*west_rows, ("Ohio", "South")])


def test_unions_reject_mismatched_schemas(spark):
    narrow = spark.sql("SELECT 1 AS a")
    wide = spark.sql("SELECT 1 AS a, 2 AS b")
    with pytest.raises(SchemaError, match="missing from input 1: b"):
        reshape.union_by_name([narrow, wide])
    with pytest.raises(SchemaError, match="column counts differ"):
        reshape.union_by_position([wide, narrow])


def test_unpivot_preserves_null_values(spark):
    wide_df = spark.sql(
        "SELECT 'West' AS region, 5.0D AS `2015`, double(NULL) AS `2016`"
    )
    long_df = reshape.unpivot_columns(
        wide_df, ["region"], ["2015", "2016"], "year", "quota"
    )
    assert_same_rows(long_df, [("West", "2015", 5.0), ("West", "2016", None)])


def test_aggregates_ignore_null_values_and_group_null_keys(spark):
    df = spark.createDataFrame(
        [(None, 1), (None, 4), (None, None), ("a", None)], ["k", "v"]
    )
    assert_same_rows(
        aggregates.grouped_sum(df, ["k"], {"v": "s"}), [(None, 5), ("a", None)]
    )
    assert_same_rows(
        aggregates.grouped_avg(df, ["k"], {"v": "m"}), [(None, 2.5), ("a", None)]
    )


class TestMatchingReturns:
    @pytest.fixture
    def orders(self, spark):
        rows = [("A", "1", 10), ("B", "1", 20), ("C", "1", 30), (None, "1", 40)]
        return spark.createDataFrame(
            rows, "order_id string, product_id string, sales int"
        )

    @pytest.fixture
    def returns(self, spark):
        rows = [("A", "1", "x"), ("A", "1", "y"), ("B", "1", None), ("C", "2", "z")]
        rows.append((None, "1", "w"))
        return spark.createDataFrame(rows, ["order_id", "product_id", "return_reason"])

    def test_keeps_all_order_lines_with_one_row_per_matching_return(
        self, orders, returns
    ):
        joined = joins.orders_with_returns(orders, returns).select(
            "sales", "return_reason"
        )
        assert_same_rows(
            joined, [(10, "x"), (10, "y"), (20, None), (30, None), (40, None)]
        )

    def test_keeps_all_returns(self, orders, returns):
        joined = joins.returns_with_orders(returns, orders).select(
            "sales", "return_reason"
        )
        assert_same_rows(
            joined, [(10, "x"), (10, "y"), (20, None), (None, "z"), (None, "w")]
        )

    def test_copies_and_returned_columns_do_not_duplicate_lines(self, orders, returns):
        enriched = joins.with_returned(joins.with_copies(orders, returns), returns)
        expected = [(10, 2, True), (20, 1, False), (30, 1, False), (40, 1, False)]
        assert_same_rows(enriched.select("sales", "copies", "returned"), expected)

    def test_rejects_column_name_collision(self, orders, returns):
        with pytest.raises(SchemaError, match="Sales"):
            joins.orders_with_returns(orders, returns.withColumn("Sales", lit(1)))


def test_running_totals_continue_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    amounts = spark.range(500).withColumn("amount", col("id") % 3)
    ranked = ranking.with_running_total(amounts, [desc("amount"), asc("id")], "amount")

    sorted_ids = sorted(range(500), key=lambda row_id: (-(row_id % 3), row_id))
    expected = [
        (row_id, index + 1, sum(prior_id % 3 for prior_id in sorted_ids[:index]), 499)
        for index, row_id in enumerate(sorted_ids)
    ]
    assert_same_rows(ranked.select("id", "rank", "before", "overall"), expected)
