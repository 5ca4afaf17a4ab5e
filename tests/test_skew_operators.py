"""Tests that salted joins and blocked windows match native Spark and distribute a hot key."""

from fractions import Fraction
from math import ceil
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from salesmill.operators.joins import lookup_join, star_join
from salesmill.operators.ordered import exact_quantiles, with_window_columns
from tests.support import make_df, collect_sorted

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.fixture
def facts(spark):
    rng = Random(0)
    keys = [1] * 12 + [None] * 3 + list(range(2, 9))
    rows = [
        (i, rng.choice(keys), rng.choice([None, None, -2, 0, 3, 5])) for i in range(600)
    ]
    return make_df(spark, "id long, key int, value int", rows)


def largest_share_of_hot_key(df):
    pandas_df = df.select("*", spark_partition_id().alias("task")).toPandas()
    return pandas_df[pandas_df["key"] == 1]["task"].value_counts(normalize=True).max()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, facts, how):
    dimension = make_df(
        spark, "key int, name string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    salted_df = lookup_join(facts, dimension, ["key"], ["id"], how)
    expected_df = facts.join(dimension, "key", how)
    assert salted_df.columns == expected_df.columns
    assert collect_sorted(salted_df) == collect_sorted(expected_df)


def test_salted_join_spreads_hot_key_across_partitions(spark, facts):
    dimension = make_df(spark, "key int, name string", [(1, "a")])
    assert largest_share_of_hot_key(facts.join(dimension, "key", "left")) == 1
    assert (
        largest_share_of_hot_key(lookup_join(facts, dimension, ["key"], ["id"])) < 0.5
    )


def test_star_join_rejects_duplicate_column_names(spark, facts):
    with pytest.raises(ValueError, match="VALUE"):
        star_join(facts, [(make_df(spark, "key int, VALUE int", []), "key")], ["id"])


@pytest.mark.parametrize("keys", [["key"], []])
def test_blocked_window_matches_native_window(facts, keys):
    blocked_df = with_window_columns(
        facts,
        keys,
        [-col("id")],
        sums={"number": lit(1), "so_far": "value"},
        totals={"whole": "value"},
        previous={"before": "value"},
        following={"after": "value"},
    )
    window = Window.partitionBy(*keys).orderBy(desc("id"))
    expected_df = facts.select(
        "*",
        row_number().over(window),
        F.sum("value").over(window),
        F.sum("value").over(Window.partitionBy(*keys)),
        lag("value").over(window),
        lead("value").over(window),
    )
    assert collect_sorted(blocked_df) == collect_sorted(expected_df)
    assert largest_share_of_hot_key(blocked_df) < 1


def test_exact_quantiles_match_nearest_rank_values(facts):
    quantiles = {"low": Fraction(1, 100), "median": Fraction(1, 2), "top": Fraction(1)}
    groups = {}
    for key, value in collect_sorted(facts.where("value IS NOT NULL"), "key", "value"):
        groups.setdefault(key, []).append(value)
    assert collect_sorted(exact_quantiles(facts, ["key"], "value", quantiles, "n")) == [
        (
            key,
            len(values),
            *[values[ceil(q * len(values)) - 1] for q in quantiles.values()],
        )
        for key, values in groups.items()
    ]
