import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.llm.arrays import HashIndex, batch_slices, segment_sums
from tallyhouse.llm.frames import apply_text_udf
from tallyhouse.llm.ranges import compute_range_bounds, range_partition_id
from tallyhouse.llm.texts import TextBatch
from tests.comparing import collect_rows


@settings(deadline=None)
@given(st.lists(st.text("aB é漢😀\x00.", max_size=30), max_size=6))
def test_runs_and_offsets_match_regex(texts):
    batch = TextBatch(pa.array(["skipped", *texts], pa.string())[1:])
    runs = batch.runs(batch.where(str.isalpha))
    starts, ends = (
        batch.characters_before(offsets, runs.owners) for offsets in runs[:2]
    )
    assert list(
        zip(runs.owners, starts, ends, batch.strings(runs.starts, runs.ends))
    ) == [
        (index, *match.span(), match[0])
        for index, text in enumerate(texts)
        for match in re.finditer("[aBé漢]+", text)
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab\x00", min_size=1, max_size=40), min_size=1, max_size=30))
def test_hashes_are_equal_iff_strings_are_equal(texts):
    batch = TextBatch(pa.array(texts * 2))
    hashes = batch.hashes(batch.offsets[:-1], batch.offsets[1:])
    assert len(set(hashes)) == len(set(texts)) == len(set(zip(hashes, texts * 2)))


def test_hash_index_finds_colliding_keys():
    keys = np.arange(100, dtype=np.uint64) << 32
    index = HashIndex(100)
    index.add(keys[:40])
    index.add(keys[40:90])
    assert index.find(keys).tolist() == [*range(90), *[-1] * 10]


def test_empty_segments_sum_to_zero_and_oversized_segment_gets_own_batch():
    assert segment_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]
    assert list(batch_slices(np.array([2, 3, 9, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]


def test_range_partitions_are_ordered_and_balanced(spark):
    df = spark.range(10_000)
    partition_id = range_partition_id(
        col("id"), compute_range_bounds(df, col("id"), 5)
    ).alias("number")
    ranges = sorted(
        collect_rows(df.groupBy(partition_id).agg(F.min("id"), F.max("id")))
    )
    assert [min_id for _, min_id, _ in ranges[1:]] == [
        max_id + 1 for _, _, max_id in ranges[:-1]
    ]
    assert all(1000 < max_id - min_id < 3000 for _, min_id, max_id in ranges)


def test_invalid_utf8_becomes_replacement_character(spark):
    # The text is corrupted on purpose.
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    result_df = invalid_df.select(apply_text_udf(lambda texts: texts, "string", "text"))
    assert collect_rows(result_df) == [("a\ufffdb",)]
