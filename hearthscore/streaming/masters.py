"""Streaming joins that build labelled master tables as module files arrive."""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hearthscore.operators.joins import HotKeys, can_broadcast, find_keys_to_salt
from hearthscore.operators.key_filter import KeyFilter
from hearthscore.operators.masters import (
    build_master,
    prepare_join_inputs,
    join_and_label_modules,
    find_master_hot_keys,
)
from hearthscore.runtime import run_concurrently, stage
from hearthscore.sources.files import exists, read_json_file, rename, write_json_atomic
from hearthscore.streaming.runner import (
    FileStreamSource,
    create_append_writer,
    start,
    state_on_disk,
)
from hearthscore.studies import CASE_ID, Study

log = logging.getLogger(__name__)


def start_stream_static_join(
    spark: SparkSession,
    study: Study,
    base_source: FileStreamSource,
    static_dfs: Mapping[str, DataFrame],
    output_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Join the study's streaming base module to its static modules and append the master rows.

    The stream is stateless, so late rows are never dropped. A module that is too large to broadcast
    is cleaned and staged once. Each batch then prefilters it by join key before the shuffle and
    detects its own hot keys. Batches are written atomically and exactly once to
    ``output_dir/batch=<number>``, so the folder is tied to its checkpoint: reset both or neither.
    """
    module_dfs = prepare_join_inputs(
        study, {**static_dfs, study.base: base_source.stream(spark)}
    )
    stream_df = module_dfs.pop(study.base)
    checks = [
        partial(can_broadcast, module_dfs[join.module], join.on) for join in study.links
    ]
    shuffle_joins = [
        join
        for join, broadcastable in zip(study.links, run_concurrently(spark, checks))
        if not broadcastable
    ]
    module_dfs |= {
        join.module: stage(module_dfs[join.module], join.module)
        for join in shuffle_joins
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_dir = f"{output_dir}/batch={batch_id}"
        if exists(spark, batch_dir):
            return
        inputs = {**module_dfs, study.base: batch_df}
        hot_keys = {join.name: HotKeys(broadcast=True) for join in study.links}
        key_filter = KeyFilter.of(batch_df, [CASE_ID]) if shuffle_joins else None
        for join in shuffle_joins:
            inputs[join.module] = stage(
                key_filter.narrow(module_dfs[join.module]), join.module
            )
            hot_keys[join.name] = find_keys_to_salt(
                batch_df, inputs[join.module], join.on
            )
        temp_dir = f"{output_dir}/_draft-{uuid.uuid4().hex}"
        join_and_label_modules(study, inputs, hot_keys).write.parquet(temp_dir)
        rename(spark, temp_dir, batch_dir)

    if exists(spark, f"{output_dir}/batch=0") and not exists(
        spark, f"{checkpoint_dir}/offsets"
    ):
        raise ValueError(
            f"{output_dir} was written under another checkpoint than {checkpoint_dir}"
        )
    return start(
        stream_df.writeStream.foreachBatch(process_batch), checkpoint_dir, every
    )


def start_stream_stream_join(
    spark: SparkSession,
    study: Study,
    sources: Mapping[str, FileStreamSource],
    output_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
    hot_keys: Mapping[str, HotKeys] | None = None,
) -> StreamingQuery:
    """Join all of a study's module streams, in any arrival order, and append the master rows.

    A match is emitted once, when both rows have arrived. That may take months, so there is no
    watermark: state is stored on disk and grows until the fieldwork ends. Only inner joins are
    supported, since without a watermark a row can never be declared unmatched.

    Rows in the state store keep their salt, so the salted keys are fixed on the first run: the
    study's placeholder keys, plus hot keys detected in the existing files or given in ``hot_keys``.
    Every restart repeats the detection and warns of new hot keys. To salt those too, rebuild the
    state by starting with a new checkpoint and output folder, which replays all files.
    """
    if any(join.how != "inner" for join in study.links):
        raise ValueError(
            f"{study.name} keeps unmatched rows, so only its base module can stream"
        )
    detected_keys = find_master_hot_keys(
        study, {name: source.so_far(spark) for name, source in sources.items()}
    )
    hot_keys_path = f"{checkpoint_dir}/hot_keys.json"
    if not exists(spark, hot_keys_path):
        initial_keys = {**detected_keys, **(hot_keys or {})}
        for join in study.links:
            placeholders = (
                list(zip(study.placeholder_keys)) if join.on == (CASE_ID,) else []
            )
            initial_keys[join.name] = initial_keys[join.name].also_left(
                placeholders, detected_keys[join.name].salts
            )
        write_json_atomic(
            spark,
            hot_keys_path,
            {join: asdict(keys) for join, keys in initial_keys.items()},
        )
    pinned_keys = {
        join: HotKeys(**keys)
        for join, keys in read_json_file(spark, hot_keys_path).items()
    }
    for join, keys in detected_keys.items():
        if new_keys := keys.missing_from(pinned_keys[join]):
            log.warning(
                "%s has %d hot keys that need a state rebuild to be split",
                join,
                len(new_keys),
            )
    stream_dfs = {name: source.stream(spark) for name, source in sources.items()}
    master_df = build_master(study, stream_dfs, hot_keys=pinned_keys)
    with state_on_disk(spark):
        return start(create_append_writer(master_df, output_dir), checkpoint_dir, every)
