"""Tests that the layers return correct results despite repeated loss of shuffle output."""

import pytest

from tests.support import assert_matches_sql, losing_shuffle_output
from tremorlake.plans import all_plans


@pytest.mark.parametrize("name", ["catalog_files_to_serving", "all_layers_answers"])
def test_lost_shuffle_output_does_not_affect_results(spark, data_dir, name):
    with losing_shuffle_output(spark):
        assert assert_matches_sql(all_plans()[name](spark, data_dir), name, data_dir)
