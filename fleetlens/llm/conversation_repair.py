"""Detect defects in conversations and repair their structure at minimum edit cost.

A *turn* is a row of ``conv_id``, ``turn``, ``role`` and ``text``. Each turn is flagged with the
first defect that applies:

- *blank*: the text contains only ASCII whitespace;
- *duplicate*: an earlier turn in the conversation has the same role and text;
- *truncated*: the last non-whitespace character is not ``.``, ``!`` or ``?``.

Blank and duplicate turns are deleted. ``edit_search`` finds the cheapest way to keep, relabel or
delete the remaining turns and insert empty ones. Texts stay in the JVM: the search receives only a
one-letter code per turn.

The unit of work is a *segment* with a bounded number of turns, and most conversations fit in one.
Longer conversations are numbered across multiple tasks, and each segment is searched for every
possible pair of entry and exit states. The same search then combines those paths hierarchically, a
bounded number of segments at a time, so the result is optimal for any conversation length.
"""

import hashlib
import json
from collections.abc import Callable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    greatest,
    lag,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    to_json,
    transform,
    try_subtract,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from fleetlens.llm import edit_search
from fleetlens.llm.batches import with_arrow_columns
from fleetlens.llm.corpus import sanitized_text
from fleetlens.llm.edit_search import EMPTY, FINISHED, EditCosts, Step, EditPath
from fleetlens.operators.joins import prepare_for_skew_join
from fleetlens.operators.ordered import SUM, with_preceding_aggregate
from fleetlens.session import materialize, ship_package

SEGMENT_TURNS = 64

# Allowed transitions between consecutive turns, as pairs of role initials.
VALID_ROLE_PAIRS = ("su", "ua", "au")
SENTENCE_TERMINATORS = (".", "!", "?")
WHITESPACE = " \t\n\v\f\r"

FAULTS = ("blank", "duplicate", "truncated")
TOTAL_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

ORDER = ("turn", "role", "text")
EDIT_PATHS_SCHEMA = "array<struct<audit:string,cost:long,entry:int,exit:int>>"
REPORTS_PER_BATCH = 256


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Return one row per ``conv_id`` and ``segment``, with its metrics and ``repaired`` turns.

    The metrics are the number of turns with each defect, ``gaps`` (skipped turn numbers),
    ``illegal`` (invalid role transitions), the total edit ``cost``, and the edit sequence
    ``audit``: K for keep, R for rerole, D for delete and I for insert. Cost ties are broken by the
    alphabetically first audit. ``whole`` is true if the segment covers the entire conversation.

    Turns are ordered by ``turn`` (nulls first), then by role and text, so a repeated row counts as
    a duplicate. Roles are identified by their initial. A null text is blank, a null role is
    unknown, and rows with a null ``conv_id`` form one conversation. Texts of any length are read in
    full, other columns are ignored, and empty input returns no rows. ``segment_turns`` sets the
    size of a unit of work and does not affect the edits.
    """
    if segment_turns < 2:
        raise ValueError("a segment must hold at least two turns")
    rows = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct("conv_id").alias("conversation"),
        col("turn").cast("long").alias("turn"),
        coalesce(make_valid_utf8(col("role").cast("string")), lit("")).alias("role"),
        sanitized_text().alias("text"),
    )
    lengths = rows.groupBy("conversation").agg(count("*").alias("length"))
    long_convs = materialize(lengths.where(col("length") > segment_turns))
    repaired = _repair_segments(
        _segment_short_conversations(
            rows.join(long_convs, "conversation", "left_anti")
        ),
        costs,
    )
    if long_convs.isEmpty():
        return repaired
    long_segments = _segment_long_conversations(
        rows.join(long_convs, "conversation"), segment_turns, costs
    )
    return repaired.unionByName(_repair_segments(long_segments, costs))


def explode_repaired_turns(segments: DataFrame) -> DataFrame:
    """Return one row per repaired turn with its ``edit``; ``segment`` and ``place`` give the order.

    ``turn`` is the original turn number. Inserted turns have a null ``turn`` and an empty text.
    """
    exploded = segments.select(
        "conv_id", "segment", posexplode("repaired").alias("place", "row")
    )
    return exploded.select("conv_id", "segment", "place", "row.*")


def renumber_turns(segments: DataFrame) -> DataFrame:
    """Return the repaired turns in the input format, with ``turn`` numbered consecutively from 0.

    Each row also has its ``edit`` and ``original_turn`` (null for inserted turns). A conversation
    whose turns were all deleted has no rows. Only long conversations need a distributed running sum
    of segment sizes. ``segments`` is read more than once, so materialize it first.
    """
    keyed = segments.withColumn("conversation", struct("conv_id"))
    keys = ["conversation", "segment"]
    long_segments = keyed.where("NOT whole")
    sizes = long_segments.select(*keys, size("repaired").alias("size"))
    offsets = with_preceding_aggregate(
        sizes, "start", SUM, col("size"), keys[:1], keys[1:]
    ).drop("size")
    return (
        keyed.where("whole")
        .unionByName(long_segments.join(offsets, keys), allowMissingColumns=True)
        .select("conv_id", "start", posexplode("repaired").alias("place", "row"))
        .select(
            "conv_id",
            (zeroifnull("start") + col("place")).alias("turn"),
            "row.role",
            "row.text",
            "row.edit",
            col("row.turn").alias("original_turn"),
        )
    )


def build_repair_report(segments: DataFrame) -> DataFrame:
    """Return one row per conversation with its metrics, full audit and ``repaired_sha256``.

    The digest covers the ``role:text`` lines. It must be computed sequentially, so the segments of
    a long conversation are streamed through a single task, which buffers only the audit.
    """
    lines = transform(
        "repaired", lambda turn: concat_ws(":", turn["role"], turn["text"])
    )
    segments = segments.withColumn("lines", lines).drop("repaired")
    digest = sha2(array_join("lines", "\n"), 256).alias("repaired_sha256")
    short_reports = segments.where("whole").select(
        "conv_id", *TOTAL_COLUMNS, "audit", digest
    )
    schema = to_arrow_schema(short_reports.schema)

    def merge_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        reports = (
            _merge_segment_reports(*group)
            for group in groupby(rows, lambda row: row["conv_id"])
        )
        while chunk := list(islice(reports, REPORTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    long_segments = segments.where("NOT whole").repartition("conv_id")
    long_reports = long_segments.sortWithinPartitions("conv_id", "segment").mapInArrow(
        merge_reports, short_reports.schema
    )
    return short_reports.unionByName(long_reports)


def _merge_segment_reports(conv_id, segments: Iterator[dict]) -> dict:
    totals, audits, digest, separator = (
        dict.fromkeys(TOTAL_COLUMNS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for segment in segments:
        totals = {name: total + segment[name] for name, total in totals.items()}
        audits.append(segment["audit"])
        for line in segment["lines"]:
            digest.update(separator + line.encode())
            separator = b"\n"
    return dict(
        totals,
        conv_id=conv_id,
        audit="".join(audits),
        repaired_sha256=digest.hexdigest(),
    )


def _segment_short_conversations(rows: DataFrame) -> DataFrame:
    """Build one segment per short conversation, using a single shuffle."""
    turn_window = Window.partitionBy("conversation").orderBy(*ORDER)
    duplicate_window = Window.partitionBy("conversation", "role", "text")
    numbered = rows.withColumns(
        {
            "position": row_number().over(turn_window) - 1,
            "previous": lag(struct("turn", "role")).over(turn_window),
            "segment": lit(0).cast("long"),
        }
    ).withColumn("first_seen", F.min("position").over(duplicate_window))
    boundary_cols = {"whole": lit(True), "entry": lit(EMPTY), "exit": lit(FINISHED)}
    return _aggregate_segments(numbered).withColumns(boundary_cols)


def _segment_long_conversations(
    rows: DataFrame, segment_turns: int, costs: EditCosts
) -> DataFrame:
    """Split long conversations into segments, each with its optimal entry and exit states."""
    segments = materialize(
        _aggregate_segments(
            _number_turns_by_slice(rows).withColumn(
                "segment", expr(f"position DIV {segment_turns}")
            ),
            expr(f"(length - 1) DIV {segment_turns} AS last"),
        )
    )

    def build_steps(shape: str, is_last: bool) -> list[Step]:
        return edit_search.build_turn_steps(shape, is_last, costs)

    best_paths = _select_best_paths(
        _with_edit_paths(segments, col("shape"), build_steps), segment_turns
    )
    boundary_states = best_paths.select(
        "conversation", "segment", "way.entry", "way.exit"
    )
    return segments.join(boundary_states, ["conversation", "segment"]).withColumn(
        "whole", lit(False)
    )


def _number_turns_by_slice(rows: DataFrame) -> DataFrame:
    """Add ``position``, ``previous`` and ``first_seen`` without a per-conversation window."""
    # A unique id lets even identical rows spread across tasks; their relative order is irrelevant.
    rows = rows.withColumn("serial", monotonically_increasing_id())
    rows = with_preceding_aggregate(
        rows, "position", SUM, lit(1), ["conversation"], [*ORDER, "serial"]
    )
    rows = materialize(rows.withColumn("digest", unhex(sha2("text", 256))))
    content_keys = ["conversation", "role", "digest"]
    position_keys = ["conversation", "position"]
    first_seen = prepare_for_skew_join(
        rows.groupBy(*content_keys).agg(F.min("position").alias("first_seen"))
    )
    previous_turns = rows.selectExpr(
        "conversation", "position + 1", "struct(turn, role)"
    )
    return rows.join(
        rows.join(first_seen, content_keys).select(*position_keys, "first_seen"),
        position_keys,
    ).join(previous_turns.toDF(*position_keys, "previous"), position_keys, "left")


def _aggregate_segments(numbered: DataFrame, *extra_group_cols: Column) -> DataFrame:
    """Aggregate each segment's defect counts, sorted ``turns`` and ``shape``."""
    last_char = right(rtrim("text", lit(WHITESPACE)), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(col("first_seen") < col("position"), "duplicate")
        .when(~last_char.isin(*SENTENCE_TERMINATORS), "truncated")
    )
    role_initial = substring("role", 1, 1)
    gap_size = greatest(try_subtract("turn", "previous.turn") - 1, lit(0))
    role_pair = concat(substring("previous.role", 1, 1), role_initial)
    turn = struct(
        "position", _encode_turn(role_initial, col("fault")).alias("letter"), *ORDER
    )
    return (
        numbered.withColumn("fault", fault)
        .groupBy("conversation", "segment", *extra_group_cols)
        .agg(
            F.sum(gap_size).alias("gaps"),
            *(count_if(col("fault") == name).alias(name) for name in FAULTS),
            count_if(~role_pair.isin(*VALID_ROLE_PAIRS)).alias("illegal"),
            sort_array(collect_list(turn)).alias("turns"),
        )
        .withColumn("shape", array_join("turns.letter", ""))
    )


def _encode_turn(role_initial: Column, fault: Column) -> Column:
    """Encode a turn as one letter of the shape string passed to the search."""

    def upper_if_truncated(letter: str) -> Column:
        return when(fault == "truncated", letter.upper()).otherwise(letter)

    letter = when(fault.isin("blank", "duplicate"), edit_search.UNUSABLE)
    for known_initial in edit_search.ROLE_INITIALS:
        letter = letter.when(
            role_initial == known_initial, upper_if_truncated(known_initial)
        )
    return letter.otherwise(upper_if_truncated(edit_search.OTHER_ROLE))


def _with_edit_paths(
    segments: DataFrame,
    input_col: Column,
    build_steps: Callable[[str, bool], list[Step]],
) -> DataFrame:
    """Materialize each segment's candidate paths (``ways``), building steps from ``input_col``."""

    def find_paths(*columns: pa.Array) -> dict:
        rows = zip(*(column.to_pylist() for column in columns))
        results = (
            edit_search.find_segment_paths(
                build_steps(value, is_last), is_first, is_last
            )
            for value, is_first, is_last in rows
        )
        return {"ways": [[path._asdict() for path in paths] for paths in results]}

    inputs = [input_col, col("segment") == 0, col("segment") == col("last")]
    with_paths = with_arrow_columns(
        segments, {"ways": EDIT_PATHS_SCHEMA}, find_paths, inputs
    )
    return materialize(with_paths.select("conversation", "segment", "last", "ways"))


def _select_best_paths(segments: DataFrame, fan_in: int) -> DataFrame:
    """Select each segment's optimal path (``way``) by recursively merging groups of ``fan_in``."""
    roots = segments.where("last = 0")
    children = segments.where("last > 0")
    root_paths = roots.selectExpr("conversation", "segment", "ways[0] AS way")
    if children.isEmpty():
        return root_paths

    def build_steps(paths_json: str, _: bool) -> list[Step]:
        child_paths = (
            [EditPath(**path) for path in paths] for paths in json.loads(paths_json)
        )
        return [edit_search.build_segment_step(paths) for paths in child_paths]

    parents = (
        children.selectExpr(
            "conversation",
            f"segment DIV {fan_in} AS segment",
            f"last DIV {fan_in} AS last",
            "struct(segment, ways) AS part",
        )
        .groupBy("conversation", "segment", "last")
        .agg(sort_array(collect_list("part"))["ways"].alias("parts"))
    )
    path_indices = (
        _select_best_paths(
            _with_edit_paths(parents, to_json("parts"), build_steps), fan_in
        )
        .select("conversation", "segment", posexplode(split("way.audit", "")))
        .selectExpr(
            "conversation",
            f"segment * {fan_in} + pos AS segment",
            f"ascii(col) - {ord(edit_search.FIRST_PATH_LABEL)} AS pick",
        )
    )
    joined = children.join(path_indices, ["conversation", "segment"])
    return root_paths.union(
        joined.selectExpr("conversation", "segment", "ways[pick] AS way")
    )


def _repair_segments(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Find each segment's minimum-cost path from ``entry`` to ``exit`` and apply its edits."""
    turn_type = pa.struct(
        {"edit": pa.string(), "origin": pa.int32(), "role": pa.string()}
    )
    result_type = pa.struct(
        {"cost": pa.int64(), "audit": pa.string(), "left": pa.list_(turn_type)}
    )

    def find_repairs(shapes: pa.Array, entries: pa.Array, goals: pa.Array) -> pa.Array:
        rows = zip(shapes.to_pylist(), entries.to_pylist(), goals.to_pylist())
        repairs = (edit_search.repair(*row, costs) for row in rows)
        return pa.array(
            [(path.cost, path.audit, turns) for path, turns in repairs], result_type
        )

    def apply_edit(edit: Column) -> Column:
        original = get("turns", edit["origin"])
        return struct(
            original["turn"].alias("turn"),
            coalesce(edit["role"], original["role"]).alias("role"),
            coalesce(original["text"], lit("")).alias("text"),
            edit["edit"].alias("edit"),
        )

    ship_package(segments.sparkSession)
    repair_col = arrow_udf(find_repairs, from_arrow_type(result_type))(
        "shape", "entry", "exit"
    )
    return segments.withColumn("found", repair_col).select(
        "conversation.conv_id",
        "segment",
        "whole",
        "gaps",
        *FAULTS,
        "illegal",
        "found.cost",
        "found.audit",
        transform("found.left", apply_edit).alias("repaired"),
    )
