"""Cut-off pages, rolling counts, the feeds' format and stalled runs."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from pawprint.plans import gifs
from pawprint.sinks.workspace import Workspace
from pawprint.sources.tables import read_table
from pawprint.streaming import stalls
from tests.conftest import duck, normalize

# A page body made up for this test, with brackets and quotes inside text.
BODY = r"""{"meta":{"n":[1,{"a":2}]}, "data":[{"id":"a\"]}","slug":"x{[","trending_datetime":null},7,{"id":"é\\","images":{"w":[1.5e3,-2]},"bitly_gif_url":"u"},
 {"id":"last","ok":true}],"pagination":{"count":3,"text":"a, b: c"}}"""


def test_stalls_do_not_depend_on_batches_and_are_reported_once(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    pages = read_table(spark, source, "gif_search_pages").unionByName(read_table(spark, source, "gif_late_pages"))
    watch = stalls.StallWatch(Workspace(spark, str(tmp_path)), gifs.topic_settings(spark, source))
    assert watch.stalls().count() == 0
    reported = []
    for batch in (1, 2, 3):
        part = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(3)) == 3 - batch)
        first = normalize(watch.take(part, batch).collect())
        assert normalize(watch.take(part, batch).collect()) == first  # a repeated batch reports the same again
        reported += [row[:3] for row in first]
    assert len(reported) == len(set(reported)) > 0
    found = normalize(watch.stalls().collect())
    assert found == normalize(duck(source).execute(stalls.STALLED_RUNS_SQL).fetchall())
    assert {row[:3] for row in found} <= set(reported)
