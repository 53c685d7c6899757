"""Tests for message compression, shuffle volume and cleanup after multi-phase exchanges."""

import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hearthscore.llm.buckets import ShardBucketing
from hearthscore.llm.compression import compress, decompress
from hearthscore.llm.language_model import PitmanYorConfig, score_documents
from hearthscore.llm.phases import Phases
from hearthscore.llm.shards import Records, Shards
from hearthscore.runtime import get_shared_folder
from hearthscore.sources.files import ScratchFolders
from tests.helpers import measured, collect_sorted_rows
from tests.llm.corpus import make_documents_df, make_random_words


def test_compression_round_trips_across_slice_sizes_and_bit_widths():
    keys = np.arange(2_000) * 7 % 1_001
    bounds = np.array([0, 1, 5, 2_000])
    narrow, wide = keys % 3, (keys - 500) << 52
    compressed_tables = [
        pa.table(compress(keys, [values], bounds)) for values in (narrow, wide)
    ]
    expected = np.tile(keys, 2), [np.append(narrow, wide)]
    np.testing.assert_equal(decompress(pa.concat_tables(compressed_tables)), expected)
    assert compressed_tables[0].nbytes < len(keys)


def test_scoring_cleans_up_shuffle_and_message_files(spark):
    def list_temp_files():
        disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
        shuffle_files = [
            f
            for d in disk_manager.localDirsString()
            for f in Path(d).glob("*/shuffle_*.data")
        ]
        shared_dir = Path(urlparse(get_shared_folder(spark)).path)
        return {*shuffle_files, *shared_dir.glob("hearthscore/parcels-*/*/*.parquet")}

    rng = random.Random(0)
    docs = make_documents_df(
        spark,
        [(doc_id, " ".join(make_random_words(rng, 200))) for doc_id in range(100)],
    )
    files_before = list_temp_files()
    conf_before = spark.conf.getAll
    scores_df = score_documents(
        docs, F.lit(False), PitmanYorConfig(burn_in=1), shard_bytes=100_000
    )
    assert len(scores_df.collect()) == 100
    assert (
        sum(
            file.stat().st_size
            for file in list_temp_files() - files_before
            if file.exists()
        )
        < 20_000
    )
    assert all(
        value == conf_before.get(key, "false")
        for key, value in spark.conf.getAll.items()
    )


def test_sweep_shuffles_four_messages_once_without_reshuffling_counts(spark):
    rng = random.Random(0)
    docs = make_documents_df(
        spark,
        [(doc_id, " ".join(make_random_words(rng, 200))) for doc_id in range(100)],
    )
    n_shards = Shards.of_texts(docs, 150_000).count
    shuffle_counts = []
    for sweeps in (1, 2):
        with measured(spark) as metrics:
            score_documents(
                docs, F.lit(False), PitmanYorConfig(burn_in=sweeps), 150_000
            )
        shuffle_counts.append(metrics.shuffled)
    assert 0 < shuffle_counts[1] - shuffle_counts[0] <= 4 * n_shards**2


@pytest.mark.parametrize("shards, count", [(1, 8), (104, 18)])
def test_assigns_shards_to_buckets_round_robin(spark, shards, count):
    bucketed_df = ShardBucketing(spark, shards, count).deal(spark.range(shards), "id")
    partitions_df = bucketed_df.select("id", F.spark_partition_id())
    assert collect_sorted_rows(partitions_df) == [
        (shard, shard % count) for shard in range(shards)
    ]
    assert bucketed_df.drop("id").distinct().count() == shards


def test_failed_exchange_drops_its_catalog_tables(spark):
    shards = Shards(spark.range(3).selectExpr("int(id) AS shard"), 3, compressed=True)
    tables_before = spark.catalog.listTables()
    with pytest.raises(InterruptedError), Phases(spark) as phases:
        phases.keep(shards.send(lambda _: Records(np.arange(3), np.arange(3), [])))
        assert spark.catalog.listTables() != tables_before
        raise InterruptedError
    assert spark.catalog.listTables() == tables_before


def test_scratch_cleanup_rejects_unmanaged_folders(spark, tmp_path):
    (tmp_path / "data").mkdir()
    with pytest.raises(KeyError):
        ScratchFolders(spark).remove(str(tmp_path), "data")
    assert (tmp_path / "data").exists()
