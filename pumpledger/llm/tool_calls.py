"""Format tool-use conversations as canonical JSON, with calls linked to results, sorted and validated.

Implemented with DataFrame functions only. A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may also
have ``tool_calls``, an array of (``id``, ``name``, ``arguments`` as JSON text, ``depends_on``), or, if its role is
``tool``, the ``tool_call_id`` it responds to. Calls and results are joined on conversation id and call id, and
long conversations are assembled in parts, so no single task has to hold an entire conversation.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    array_sort,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    flatten,
    floor,
    isnull,
    lit,
    octet_length,
    parse_json,
    pmod,
    posexplode,
    rtrim,
    shiftright,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    variant_get,
    when,
    xxhash64,
)

from pumpledger.functions.fields import optional_field
from pumpledger.functions.json_text import is_json_value
from pumpledger.llm.json_schema import (
    require_supported_schema,
    schema_depth,
    find_violations,
)
from pumpledger.llm.skew import broadcast_if_small
from pumpledger.session import materialize

CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

# Fragment kinds, in sort order. The JSON is assembled from fragments so that message text is shuffled only once.
_SPEECH, _CALL, _DEPENDENCY, _RESULT = range(4)


def format_conversations(
    messages: DataFrame,
    tool_schemas: Mapping[str, Mapping],
    turns_per_part: int = 1024,
    rows_per_piece: int = 2048,
) -> DataFrame:
    """Return one row per conversation, or one per ``turns_per_part`` turns for longer conversations.

    ``tool_schemas`` maps each tool name to the JSON Schema of its arguments. The output columns are ``conv_id``,
    ``part``, ``n_messages``, ``n_calls``, ``problems`` (sorted), ``valid`` (true if ``problems`` is empty), ``json``
    and ``piece``. The JSON is ``{"messages":[...]}`` with sorted keys and no whitespace or null fields. Call
    arguments are canonicalised too.

    Output is in topological order. Messages are sorted by turn. Within a message, calls come after their
    dependencies and otherwise keep their input order. Results directly follow the calling message, in call order,
    regardless of when they were logged. Invalid records are kept and reported in ``problems`` as
    ``<call id>: <error>``, where the error is one of ``missing id``, ``duplicate id``, ``unknown tool``,
    ``malformed arguments``, a schema violation, ``dependency cycle``, ``unknown dependency``, ``later dependency``,
    ``no result``, ``duplicate result`` or ``result without call``.

    Rows are deduplicated on the message columns, and ties within a turn are broken by content hash. Messages with
    a null turn go into a separate, null ``part``. Rows with a null ``conv_id`` are treated as one conversation.
    Other columns are ignored.

    To keep output rows small, oversized parts are split. A part has a single ``piece``, numbered 0, unless duplicate
    or null turn numbers push it above ``rows_per_piece`` rows, or its calls have more results than that. It is then
    split at message boundaries into pieces of about ``rows_per_piece`` rows, or up to twice that including results.
    Splitting preserves order, and piece numbers are increasing but not consecutive.
    """
    if min(turns_per_part, rows_per_piece) < 1:
        raise ValueError("A part needs at least one turn, and a piece one row.")
    for schema in tool_schemas.values():
        require_supported_schema(schema)
    keyed_df = _with_message_key(messages)
    is_result = col("role").eqNullSafe("tool")
    chat_messages = keyed_df.where(~is_result)
    results = keyed_df.where(is_result).withColumn("key", _call_key("tool_call_id"))
    calls = materialize(_validate_calls(chat_messages, tool_schemas))

    first_calls = (
        calls.where("id IS NOT NULL")
        .groupBy("key")
        .agg(F.min(struct("at", "step", "name")).alias("owner"))
    )
    result_stats = results.groupBy("key").agg(
        F.min("at").alias("answer"), count("*").alias("results")
    )
    call_lookup = materialize(
        first_calls.join(result_stats.hint("shuffle_hash"), "key", "left")
    ).hint("shuffle_hash")
    fragments = (
        _build_message_fragments(chat_messages)
        .union(_build_call_fragments(calls, call_lookup))
        .union(_build_result_fragments(results, call_lookup))
    )

    entry = struct("place", "kind", "step", "at", "json", "problems")
    grouped = _group_by_piece(
        fragments, messages, call_lookup, turns_per_part, rows_per_piece
    )
    pieces = grouped.agg(array_sort(collect_set(entry)).alias("entries"))
    errors = array_sort(array_distinct(flatten("entries.problems")))
    messages_json = substr(array_join("entries.json", ""), lit(2))
    return pieces.select(
        "conv_id",
        "part",
        _count_entries(_SPEECH, _RESULT).alias("n_messages"),
        _count_entries(_CALL).alias("n_calls"),
        errors.alias("problems"),
        (array_size(errors) == 0).alias("valid"),
        concat(lit('{"messages":['), messages_json, lit("]}")).alias("json"),
        "piece",
    )


def _with_message_key(messages: DataFrame) -> DataFrame:
    """Add ``at``, a composite key used to identify and sort messages."""
    projected_df = messages.select(
        "conv_id",
        "turn",
        "role",
        "text",
        array_compact(optional_field(messages, "tool_calls", CALLS_SCHEMA)).alias(
            "tool_calls"
        ),
        optional_field(messages, "tool_call_id", "string").alias("tool_call_id"),
    )
    content_hash = xxhash64(
        to_json(struct("role", "text", "tool_calls", "tool_call_id"))
    )
    return projected_df.withColumn(
        "at", struct("conv_id", "turn", content_hash.alias("content"))
    ).drop("conv_id", "turn")


def _group_by_piece(
    fragments: DataFrame,
    messages: DataFrame,
    call_lookup: DataFrame,
    turns_per_part: int,
    rows_per_piece: int,
) -> GroupedData:
    """Group the fragments by ``conv_id``, ``part`` and ``piece``.

    Each turn of an oversized part is split into equal-width ranges of the content hash. Messages within a turn are
    sorted by that hash, so order is preserved. A part that isn't oversized forms a single range. Each range (the
    ``stretch`` column) becomes one piece, unless its calls have too many results and it must be split further.
    """

    def part_key(conv_id_col: str, turn_col: str) -> Column:
        return struct(
            col(conv_id_col).alias("conv_id"),
            floor(col(turn_col) / turns_per_part).alias("part"),
        )

    range_counts = messages.groupBy(part_key("conv_id", "turn").alias("whole")).agg(
        ceil(count("*") / rows_per_piece).alias("ranges")
    )
    oversized_parts = broadcast_if_small(
        materialize(range_counts.where("ranges > 1")),
        64 + octet_length(to_json("whole")),
    )

    def with_range_key(df: DataFrame, output_col: str, key_col: str) -> DataFrame:
        joined_df = df.withColumn(
            "whole", part_key(f"{key_col}.conv_id", f"{key_col}.turn")
        ).join(oversized_parts, "whole", "left")
        turn_offset = coalesce(pmod(f"{key_col}.turn", lit(turns_per_part)), lit(0))
        hash_range = shiftright(
            (shiftright(f"{key_col}.content", 32) + 2**31) * col("ranges"), 32
        )
        range_id = coalesce(turn_offset * col("ranges") + hash_range, lit(0))
        return joined_df.select(
            *df.columns, struct("whole", range_id.alias("number")).alias(output_col)
        )

    result_counts = (
        with_range_key(call_lookup, "stretch", "owner.at")
        .groupBy("stretch")
        .agg(F.sum("results").alias("results"))
    )
    skewed_ranges = materialize(
        result_counts.where(col("results") > rows_per_piece).select("stretch")
    )
    keyed_df = with_range_key(fragments, "stretch", "place")
    piece_id = col("stretch.number")
    if not skewed_ranges.isEmpty():
        keyed_df = _split_skewed_ranges(
            with_range_key(keyed_df, "logged", "at"), skewed_ranges, rows_per_piece
        )
        piece_id = piece_id * coalesce("cuts", lit(1)) + coalesce("cut", lit(0))
    return keyed_df.groupBy(
        "stretch.whole.conv_id", "stretch.whole.part", piece_id.alias("piece")
    )


def _split_skewed_ranges(
    fragments: DataFrame, skewed_ranges: DataFrame, rows_per_piece: int
) -> DataFrame:
    """Add each fragment's split index in its skewed range (``cut``) and its part's maximum split count (``cuts``).

    Splits fall on cell boundaries. A cell is either one message or the results of one call that were ``logged`` in
    the same range, so cells are small and sort in the same order as their fragments.
    """

    def maybe_broadcast(materialized_df: DataFrame, key_col: str) -> DataFrame:
        return broadcast_if_small(materialized_df, 64 + octet_length(to_json(key_col)))

    result_key = when(col("kind") == _RESULT, struct("step", "logged")).alias("results")
    keyed_df = fragments.withColumn("cell", struct("stretch", "place", result_key))
    cells = keyed_df.join(
        maybe_broadcast(skewed_ranges, "stretch"), "stretch", "semi"
    ).groupBy("cell")
    cell_sizes = cells.agg(count_distinct("at").alias("size"))
    row_offset = F.sum("size").over(
        Window.partitionBy("cell.stretch").orderBy("cell")
    ) - col("size")
    cell_splits = materialize(
        cell_sizes.select("cell", floor(row_offset / rows_per_piece).alias("cut"))
    )
    split_counts = cell_splits.groupBy(col("cell.stretch.whole").alias("whole")).agg(
        (F.max("cut") + 1).alias("cuts")
    )
    joined_df = keyed_df.join(
        maybe_broadcast(cell_splits, "cell"), "cell", "left"
    ).withColumn("whole", col("stretch.whole"))
    return joined_df.join(
        maybe_broadcast(materialize(split_counts), "whole"), "whole", "left"
    )


def _call_key(call_id_col: str) -> Column:
    return struct("at.conv_id", col(call_id_col).alias("id"))


def _format_errors(
    call_id_col: str,
    error_conditions: Mapping[str, Column],
    extra_errors: Column | None = None,
) -> Column:
    errors = array_compact(
        array(*(when(condition, name) for name, condition in error_conditions.items()))
    )
    errors = (
        errors
        if extra_errors is None
        else concat(errors, coalesce(extra_errors, array()))
    )
    return transform(errors, lambda error: concat_ws(": ", call_id_col, error))


def _sort_calls_topologically(calls: Column) -> Column:
    """Sort a message's calls into (``call``, ``cyclic``) structs with Kahn's algorithm. Cycle-blocked calls go last."""

    def emit_ready_calls(state: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return arrays_overlap(
                call["depends_on"], state["waiting"]["id"]
            ).eqNullSafe(True)

        sorted_calls = concat(
            state["done"], F.filter(state["waiting"], lambda call: ~is_blocked(call))
        )
        return struct(
            sorted_calls.alias("done"),
            F.filter(state["waiting"], is_blocked).alias("waiting"),
        )

    def with_cyclic_flag(call_array: Column, cyclic: bool) -> Column:
        return transform(
            call_array,
            lambda call: struct(call.alias("call"), lit(cyclic).alias("cyclic")),
        )

    def finish(state: Column) -> Column:
        return concat(
            with_cyclic_flag(state["done"], False),
            with_cyclic_flag(state["waiting"], True),
        )

    initial_state = struct(array(), calls).cast(
        f"struct<done: {CALLS_SCHEMA}, waiting: {CALLS_SCHEMA}>"
    )
    return aggregate(calls, initial_state, emit_ready_calls, finish)


def _validate_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Return one row per call, with its position in the message (``step``), its ``json`` and call-level errors."""
    call_messages = (
        messages.where(array_size("tool_calls") > 0)
        .select("at", "tool_calls")
        .distinct()
    )
    exploded_df = call_messages.select(
        "*",
        posexplode(_sort_calls_topologically(col("tool_calls"))).alias("step", "entry"),
    )
    is_last = (col("step") == array_size("tool_calls") - 1).alias("is_last")
    schemas_by_tool = variant_get(
        parse_json(lit(json.dumps(tool_schemas))), "$", "map<string, variant>"
    )
    calls = exploded_df.select(
        "at", "step", is_last, "entry.cyclic", "entry.call.*"
    ).withColumns(
        {
            "parsed": when(is_json_value("arguments"), try_parse_json("arguments")),
            "schema": try_element_at(schemas_by_tool, "name"),
            "depends_on": array_sort(array_distinct(array_compact("depends_on"))),
        }
    )
    parsed_args = col("parsed")
    schema = col("schema")
    max_depth = max(map(schema_depth, tool_schemas.values()), default=0)
    violations = when(
        parsed_args.isNotNull() & schema.isNotNull(),
        find_violations(parsed_args, schema, max_depth),
    )
    error_conditions = {
        "unknown tool": schema.isNull(),
        "malformed arguments": parsed_args.isNull(),
        "dependency cycle": col("cyclic"),
    }
    # The variant type stores object keys in sorted order. Arguments that aren't valid JSON are kept as a string.
    canonical_call = struct(
        coalesce(parsed_args, col("arguments").cast("variant")).alias("arguments"),
        when(array_size("depends_on") > 0, col("depends_on")).alias("depends_on"),
        "id",
        "name",
    )
    return calls.select(
        "at",
        "step",
        "is_last",
        "id",
        "name",
        "depends_on",
        _call_key("id").alias("key"),
        _to_json(canonical_call).alias("json"),
        _format_errors("id", error_conditions, violations).alias("problems"),
    )


def _to_json(value: Column) -> Column:
    return to_json(value, {"ignoreNullFields": "true"})


def _fragment_columns(
    kind: int, sort_key: Column, step: Column, json_text: Column, errors: Column
) -> list[Column]:
    columns = {
        "kind": lit(kind),
        "place": sort_key,
        "step": step,
        "json": json_text,
        "problems": errors,
    }
    return [col("at"), *(value.alias(name) for name, value in columns.items())]


def _count_entries(*kinds: int) -> Column:
    return array_size(F.filter("entries.kind", lambda kind: kind.isin(*kinds))).cast(
        "long"
    )


def _build_message_fragments(messages: DataFrame) -> DataFrame:
    """Build fragments for non-result messages, leaving any ``tool_calls`` array open for the call fragments."""
    has_calls = array_size("tool_calls") > 0
    calls_placeholder = when(has_calls, array().cast("array<int>")).alias("tool_calls")
    message_json = concat(
        lit(","),
        _to_json(struct(col("text").alias("content"), "role", calls_placeholder)),
    )
    json_text = when(has_calls, rtrim(message_json, lit("]}"))).otherwise(message_json)
    return messages.select(
        _fragment_columns(_SPEECH, col("at"), lit(0), json_text, array())
    )


def _build_call_fragments(calls: DataFrame, call_lookup: DataFrame) -> DataFrame:
    """Build call fragments, which sort after their message, and error fragments for unmet dependencies."""
    message_key, step = col("at"), col("step")
    is_first_call = (col("owner.at") == message_key) & (col("owner.step") == step)
    error_conditions = {
        "missing id": isnull("id"),
        "duplicate id": ~is_first_call,
        "no result": is_first_call & isnull("answer"),
    }
    json_text = concat("json", when(col("is_last"), "]}").otherwise(","))
    joined_df = calls.join(call_lookup, "key", "left")
    call_fragments = joined_df.select(
        _fragment_columns(
            _CALL,
            message_key,
            step,
            json_text,
            concat("problems", _format_errors("id", error_conditions)),
        )
    )

    dependencies = calls.select(
        "at", "step", "id", explode("depends_on").alias("needed")
    )
    dependency_errors = {
        "unknown dependency": isnull("owner"),
        "later dependency": col("owner.at") > message_key,
    }
    resolved_df = dependencies.withColumn("key", _call_key("needed")).join(
        call_lookup, "key", "left"
    )
    dependency_fragments = resolved_df.select(
        _fragment_columns(
            _DEPENDENCY,
            message_key,
            step,
            lit(""),
            _format_errors("id", dependency_errors),
        )
    )
    return call_fragments.union(dependency_fragments.where(array_size("problems") > 0))


def _build_result_fragments(results: DataFrame, call_lookup: DataFrame) -> DataFrame:
    """Build result fragments with the sort key of the matching call. Unmatched results keep their own key."""
    message_json = _to_json(
        struct(col("text").alias("content"), "owner.name", "role", "tool_call_id")
    )
    is_duplicate = col("answer") != col("at")
    error_conditions = {
        "result without call": isnull("owner"),
        "duplicate result": is_duplicate,
    }
    sort_key = coalesce("owner.at", "at")
    json_text = concat(lit(","), message_json)
    joined_df = results.join(call_lookup, "key", "left")
    return joined_df.select(
        _fragment_columns(
            _RESULT,
            sort_key,
            col("owner.step"),
            json_text,
            _format_errors("tool_call_id", error_conditions),
        )
    )
