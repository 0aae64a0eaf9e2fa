"""The reports that train forests, with few trees to keep the tests quick."""
import os

import pytest
from latewing.plans import reports, streams


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_streamed_scores_equal_batch_scores(spark, folder):
    streamed = streams.streaming_open_leg_scoring(spark, folder)
    batch = reports.score_open_legs(spark, folder).select(*streamed.columns)
    assert batch.count() > 0
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
