"""Format conversations for training, applying a minimum-cost repair to their role sequence.

A valid conversation is an optional system message followed by alternating user and assistant
messages, ending with the assistant. Dynamic programming chooses which turns to merge or relabel
and where to insert empty messages.

No task has to hold an entire long conversation. It is split into segments, each segment is reduced
to a minimum-cost matrix, and the matrices are combined by a min-plus tree reduction. The optimal
path is then propagated back down as each segment's start and end states, so the total cost is
still minimal.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    floor,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type

from galeworks.llm.chat_grammar import (
    ROLES,
    START,
    RepairCosts,
    Grammar,
    min_plus_product,
    render_turns,
    role_of,
)
from galeworks.llm.corpus import text_column
from galeworks.llm.hot_keys import with_key_aggregates
from galeworks.operators.ordered import with_global_row_number
from galeworks.runtime import broadcast_if_small, materialize, register_pickle_by_value

register_pickle_by_value(__name__)

TURNS_PER_SEGMENT = 1024
RENDERED_SCHEMA = """
    text string, assistant_spans array<struct<start: bigint, end: bigint>>, n_turns bigint,
    n_messages bigint, n_merged bigint, n_relabelled bigint, n_inserted bigint,
    repair_cost double"""


def _to_cost_matrices(flat: list[float]) -> np.ndarray:
    return np.reshape(flat, (-1, len(ROLES), len(ROLES)))


def _mark_full_conversation(df: DataFrame) -> DataFrame:
    """Set the boundary states of segments that span an entire conversation."""
    return df.withColumns({"first": lit(START), "last": lit(None).cast("int")})


def _boundary_states(
    segments_df: DataFrame, max_segments: int, grammar: Grammar, fan_in: int
) -> DataFrame:
    """Compute each segment's ``first`` and ``last`` state from the ``costs`` matrices.

    ``max_segments`` is an upper bound on the number of segments per conversation.
    """
    if max_segments <= 1:
        return _mark_full_conversation(segments_df.select("chat", "part"))

    @arrow_udf("array<double>")
    def combine_costs(steps: pa.Array) -> pa.Array:
        return pa.array(
            [
                min_plus_product(_to_cost_matrices(flat)).ravel()
                for flat in steps.to_pylist()
            ]
        )

    @arrow_udf("array<int>")
    def find_best_path(
        steps: pa.Array, first_states: pa.Array, last_states: pa.Array
    ) -> pa.Array:
        rows = zip(
            map(_to_cost_matrices, steps.to_pylist()),
            first_states.to_pylist(),
            last_states.to_pylist(),
        )
        paths = [grammar.cheapest_path(*row)[:-1] + [row[2]] for row in rows]
        return pa.array(paths, pa.list_(pa.int32()))

    sorted_segments = sort_array(collect_list(struct("part", "costs")))
    groups = segments_df.groupBy("chat", floor(col("part") / fan_in).alias("group"))
    groups = materialize(
        groups.agg(flatten(sorted_segments["costs"])).toDF("chat", "part", "steps")
    )
    parents_df = groups.withColumn("costs", combine_costs("steps"))
    states_df = groups.join(
        _boundary_states(parents_df, -(-max_segments // fan_in), grammar, fan_in),
        ["chat", "part"],
    )
    return (
        states_df.select(
            "chat", "part", find_best_path("steps", "first", "last").alias("path")
        )
        .select(
            "*", posexplode(F.slice("path", 1, size("path") - 1)).alias("nth", "first")
        )
        .withColumn("part", col("part") * fan_in + col("nth"))
        .select("chat", "part", "first", get("path", col("nth") + 1).alias("last"))
    )


def _split_long_conversations(
    turns_df: DataFrame, max_turns: int, grammar: Grammar, part_turns: int
) -> DataFrame:
    """Split long conversations into segments, each annotated with its start and end state."""

    @arrow_udf("array<double>")
    def compute_costs(roles: pa.Array) -> pa.Array:
        segment_matrices = (
            grammar.matrices[list(map(role_of, role_names))]
            for role_names in roles.to_pylist()
        )
        return pa.array(
            [min_plus_product(matrices).ravel() for matrices in segment_matrices]
        )

    numbered_df = materialize(
        with_global_row_number(turns_df.distinct(), ["chat", "said"])
    )
    with_start_df = with_key_aggregates(
        numbered_df, "chat", "position", {"opening": (F.min, "position")}
    )
    segment_id = floor((col("position") - col("opening")) / part_turns).alias("part")
    segments_df = materialize(
        with_start_df.groupBy("chat", segment_id).agg(
            sort_array(collect_list("said")).alias("turns")
        )
    )
    costs_df = segments_df.select(
        "chat", "part", compute_costs("turns.role").alias("costs")
    )
    states_df = _boundary_states(
        costs_df, -(-max_turns // part_turns), grammar, part_turns
    )
    return segments_df.join(states_df, ["chat", "part"])


def format_conversations(
    turns_df: DataFrame,
    costs: RepairCosts = RepairCosts(),
    part_turns: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Render ``conv_id, turn, role, text`` rows as ChatML, with one row per conversation.

    Each row has the ``text``, the ``assistant_spans`` to train on (code point offsets, end
    exclusive), counts of turns, messages and each repair type, and the ``repair_cost``. Conversations
    with more than ``part_turns`` turns span several rows; concatenate their texts in ``part`` order.

    Turns are ordered by turn number (nulls last), then by role and text. Duplicate rows count once.
    Null text is treated as empty. A null or unknown role is assigned whichever role fits, at no
    cost. Rows with a null ``conv_id`` form one conversation.
    """
    if part_turns < 2:
        raise ValueError("A part needs room for at least two turns.")
    grammar = Grammar(costs)

    @arrow_udf(RENDERED_SCHEMA)
    def render_segments(
        roles: pa.Array, texts: pa.Array, first_states: pa.Array, last_states: pa.Array
    ) -> pa.Array:
        rows = []
        for role_names, *render_args in zip(roles, texts, first_states, last_states):
            role_ids = list(map(role_of, role_names.as_py()))
            fields = vars(
                render_turns(
                    grammar, role_ids, *(value.as_py() for value in render_args)
                )
            )
            rows.append(
                {"text": "".join(fields.pop("pieces")), "n_turns": len(role_ids)}
                | fields
            )
        return pa.array(rows, result_type)

    result_type = to_arrow_type(render_segments.returnType)
    text = coalesce(text_column(), lit("")).alias("text")
    keyed_df = turns_df.select(
        struct("conv_id").alias("chat"),
        struct(col("turn").isNull().alias("unplaced"), "turn", "role", text).alias(
            "said"
        ),
    )
    long_chats_df = broadcast_if_small(
        keyed_df.groupBy("chat").count().where(col("count") > part_turns)
    )
    short_chat_groups = keyed_df.join(long_chats_df, "chat", "left_anti").groupBy(
        "chat"
    )
    segments_df = _mark_full_conversation(
        short_chat_groups.agg(sort_array(collect_set("said")).alias("turns"))
    )
    segments_df = segments_df.withColumn("part", lit(0).cast("bigint"))
    if max_turns := long_chats_df.agg(F.max("count")).first()[0]:
        split_df = _split_long_conversations(
            keyed_df.join(long_chats_df, "chat", "left_semi"),
            max_turns,
            grammar,
            part_turns,
        )
        segments_df = segments_df.unionByName(split_df)
    rendered = render_segments("turns.role", "turns.text", "first", "last").alias(
        "done"
    )
    return segments_df.select("chat.conv_id", "part", rendered).select(
        "conv_id", "part", "done.*"
    )
