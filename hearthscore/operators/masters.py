"""Join modules into a study's labelled master table."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscore.errors import AmbiguousColumnError, MissingInputError
from hearthscore.operators.columns import (
    normalize_keys,
    select_existing,
    apply_standard_names,
)
from hearthscore.operators.joins import (
    HotKeys,
    skew_join,
    can_broadcast,
    find_hot_keys_for_joins,
)
from hearthscore.runtime import run_concurrently, repartition_small_scan
from hearthscore.studies import CASE_ID, JoinSpec, Study

Modules = Mapping[str, DataFrame]


def build_master(
    study: Study,
    modules: Modules,
    carry: Sequence[str] = (),
    hot_keys: Mapping[str, HotKeys] | None = None,
) -> DataFrame:
    """Join a study's modules on normalized keys and label each resulting row.

    Duplicate keys fan out and null keys never match. The label is computed before numeric nulls
    are filled with 0, so a missing answer triggers no rule; strings pass through unchanged.
    Features absent from all modules are omitted, and ``carry`` lists extra columns to keep. If any
    module is a stream, ``hot_keys`` must map each join name to the keys to salt.
    """
    inputs = prepare_join_inputs(study, modules, carry)
    hot_keys = hot_keys or _find_shuffle_hot_keys(
        study, inputs, _get_shuffle_joins(study, inputs)
    )
    return join_and_label_modules(study, inputs, hot_keys, carry)


def join_and_label_modules(
    study: Study,
    inputs: Modules,
    hot_keys: Mapping[str, HotKeys],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Join and label the modules returned by :func:`prepare_join_inputs`."""
    joined = _with_rule_flag(
        study, study.base, repartition_small_scan(inputs[study.base])
    )
    for join in study.links:
        module = _with_rule_flag(study, join.module, inputs[join.module])
        joined = skew_join(joined, module, join.on, join.how, hot_keys[join.name])
    flags = [
        f"{_flag_column_name(name)} IS TRUE"
        for name in inputs
        if _flag_column_name(name) in joined.columns
    ]
    labelled = joined.withColumn(
        study.label, F.expr(f"int({' OR '.join(flags) or 'false'})")
    )
    return select_existing(labelled, [*study.columns, *carry]).fillna(0)


def find_master_hot_keys(
    study: Study, modules: Modules, samples: Modules | None = None
) -> dict[str, HotKeys]:
    """Find the keys each join must salt when neither side is broadcast, as in a stream-stream join.

    The modules are not read if ``samples`` holds a random ``SAMPLE_FRACTION`` of each one's keys.
    """
    if samples is None:
        return _find_shuffle_hot_keys(
            study, prepare_join_inputs(study, modules), study.links
        )
    sampled_keys = {name: normalize_keys(samples[name]) for name in study.modules}
    return _find_shuffle_hot_keys(study, sampled_keys, study.links, probed=True)


def get_used_columns(
    study: Study, columns: Sequence[str], carry: Sequence[str] = ()
) -> list[str]:
    """Return the module ``columns`` that the study uses as join keys, label inputs or output."""
    used_cols = {*study.keys, *study.features, *study.label_inputs(columns), *carry}
    used_cols.update(name for join in study.links for name in join.on)
    return [name for name in columns if name in used_cols]


def check_complete(study: Study, headers: Mapping[str, Sequence[str]]) -> None:
    """Raise if a module, a join key or a column required for the label is missing."""
    missing = [f"module {name}" for name in study.modules if name not in headers]
    if not missing:
        for join in study.links:
            for module in (study.base, join.module):
                missing += [
                    f"{key} in {module}"
                    for key in join.on
                    if key not in headers[module]
                ]
        available_cols = {name for module in study.modules for name in headers[module]}
        missing += [
            name
            for rule in study.rules
            for name in rule.required
            if name not in available_cols
        ]
    if missing:
        raise MissingInputError(
            f"{study.name} lacks {', '.join(dict.fromkeys(missing))}"
        )


def check_unambiguous(
    study: Study, headers: Mapping[str, Sequence[str]], carry: Sequence[str] = ()
) -> None:
    """Raise if a used column occurs more than once, other than as a key on both sides of a join."""
    join_keys = {join.module: join.on for join in study.links}
    modules_by_column = defaultdict(list)
    for module in study.modules:
        for name in get_used_columns(study, headers[module], carry):
            modules_by_column[name].append(module)
        for name in join_keys.get(module, ()):
            modules_by_column[name].remove(module)
    for name, module_names in modules_by_column.items():
        if len(module_names) > 1:
            raise AmbiguousColumnError(
                f"{study.name} needs column {name}, which occurs in {' and in '.join(module_names)}"
            )


def prepare_join_inputs(
    study: Study, modules: Modules, carry: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Validate a study's modules, normalize their keys and prune unused columns."""
    renamed = {
        name: apply_standard_names(modules[name])
        for name in study.modules
        if name in modules
    }
    headers = {name: module.columns for name, module in renamed.items()}
    check_complete(study, headers)
    check_unambiguous(study, headers, carry)
    for join in study.links:
        # Null keys never match. Making the column non-nullable stops Spark from normalizing every
        # key a second time just for the null check.
        renamed[join.module] = (
            renamed[join.module].dropna(subset=CASE_ID).fillna("", CASE_ID)
        )
    return {
        name: normalize_keys(
            select_existing(module, get_used_columns(study, headers[name], carry))
        )
        for name, module in renamed.items()
    }


def _with_rule_flag(study: Study, name: str, module: DataFrame) -> DataFrame:
    """Apply the label rules before the join, to shuffle one flag instead of all their inputs."""
    if not study.label_inputs(module.columns):
        return module
    flagged = module.withColumn(_flag_column_name(name), study.flags(module.columns))
    # The explode blocks pushdown of later filters on the label. Pushed past the renaming of a whole
    # question family, a filter makes Spark infer a constraint for every combination of aliases.
    return flagged.withColumn(
        _flag_column_name(name), F.expr(f"explode(array({_flag_column_name(name)}))")
    )


def _flag_column_name(module: str) -> str:
    return f"_flagged_by_{module}"


def _get_shuffle_joins(study: Study, inputs: Modules) -> list[JoinSpec]:
    checks = [
        partial(can_broadcast, inputs[join.module], join.on) for join in study.links
    ]
    results = run_concurrently(inputs[study.base].sparkSession, checks)
    return [
        join
        for join, is_broadcastable in zip(study.links, results)
        if not is_broadcastable
    ]


def _find_shuffle_hot_keys(
    study: Study,
    inputs: Modules,
    shuffle_joins: Sequence[JoinSpec],
    probed: bool = False,
) -> dict[str, HotKeys]:
    """Find the keys to salt for ``shuffle_joins``. The remaining joins are broadcast."""
    right_sides = [(inputs[join.module], join.on) for join in shuffle_joins]
    hot_keys = dict.fromkeys(study.links, HotKeys(broadcast=True))
    hot_keys.update(
        zip(
            shuffle_joins,
            find_hot_keys_for_joins(inputs[study.base], right_sides, probed),
        )
    )
    # A hot key in a joined module fans out its base rows, which makes it hot in later joins too.
    for earlier, later in combinations(study.links, 2):
        if set(later.on) <= set(earlier.on):
            key_indices = [earlier.on.index(name) for name in later.on]
            fanout_keys = [
                tuple(key[i] for i in key_indices) for key in hot_keys[earlier].right
            ]
            hot_keys[later] = hot_keys[later].also_left(
                fanout_keys, hot_keys[earlier].salts
            )
    return {join.name: hot for join, hot in hot_keys.items()}
