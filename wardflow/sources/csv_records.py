"""Split CSV files into records in parallel, even when quoted fields contain line breaks.

A task reading a block from the middle of a file cannot tell whether it starts inside a quoted
field, so every block is parsed for both starting states. An ordered scan over one summary row per
block then resolves the actual states. Only the lines of multiline records need to be regrouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    split,
    struct,
    when,
)

from wardflow.operators.joins import skew_join
from wardflow.sources.scratch import materialize

# Quotes in a quoted field are escaped by doubling. A quote inside an unquoted field is literal.
_FIELD = r'(?:"[^"]*+")*+(?!")[^,]*+'
_UNCLOSED_QUOTE = rf'\A(?:{_FIELD},)*+(?:"[^"]*+")*+"[^"]*+\z'
_AFTER_BARE_CR = r"(?<=\r)(?!\n)"
# Parser state at a line or block boundary: outside or inside a quoted field.
_STATES = _OUTSIDE, _INSIDE = 0, 1
_BLOCK = ["file", "block"]


def ends_in_quotes(line: Column) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE)


def assemble_records(text_df: DataFrame) -> DataFrame:
    """Return each record's ``file``, 0-based ``record`` index and ``text`` with its line endings.

    ``text_df`` must be a text file scan split on line feeds only. Blank lines between records are
    dropped. Raises ``ValueError`` if a file ends inside a quoted field.
    """
    lines = materialize(_with_candidate_states(_split_lines_keep_ends(text_df)))
    blocks = materialize(_resolve_block_states(lines))
    if unclosed := blocks.where("unclosed").select("file").first():
        raise ValueError(f"{unclosed.file} ends inside a quoted field")

    line_state = col("readings")[col("entry")]
    record_index = (col("records_before") + line_state["records_before"]).alias(
        "record"
    )
    joined = skew_join(lines, blocks, _BLOCK)
    is_multiline = (line_state["before"] == _INSIDE) | (line_state["after"] == _INSIDE)
    single_line_df = joined.where(~is_multiline & line_state["ends_record"]).select(
        "file", record_index, "text"
    )
    sorted_lines = sort_array(collect_list(struct("block", "position", "text")))["text"]
    multiline_df = (
        joined.where(is_multiline)
        .groupBy("file", record_index)
        .agg(array_join(sorted_lines, ""))
    )
    return single_line_df.union(multiline_df)


def _split_lines_keep_ends(text_df: DataFrame) -> DataFrame:
    split_df = text_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        split(concat("value", lit("\n")), _AFTER_BARE_CR).alias("parts"),
    )
    lines = split_df.select(*_BLOCK, "line", posexplode("parts").alias("part", "text"))
    return lines.select(*_BLOCK, struct("line", "part").alias("position"), "text")


def _with_candidate_states(lines: DataFrame) -> DataFrame:
    """Add ``readings``: a line's parse result for each possible starting state of its block."""
    text = col("text")
    block_window = Window.partitionBy(*_BLOCK).orderBy("position")
    preceding_rows = block_window.rowsBetween(Window.unboundedPreceding, -1)
    exit_states = [
        ends_in_quotes(line).cast("int") for line in (text, concat(lit('"'), text))
    ]

    def build_candidate(entry_state: int) -> Column:
        exit_state = col("states")[entry_state]
        ends_record = (exit_state == _OUTSIDE) & text.rlike(r"[^\x00-\x20]")
        return struct(
            lag(exit_state, default=entry_state).over(block_window).alias("before"),
            exit_state.alias("after"),
            ends_record.alias("ends_record"),
            count(when(ends_record, 1)).over(preceding_rows).alias("records_before"),
        )

    states_df = _compose_transitions(
        lines.withColumn("exits", array(exit_states)), block_window
    )
    return states_df.select(
        *lines.columns, array(*map(build_candidate, _STATES)).alias("readings")
    )


def _resolve_block_states(lines: DataFrame) -> DataFrame:
    """Compute each block's actual ``entry`` state, ``records_before`` and ``unclosed`` flag."""
    last_line = col("last")
    file_window = Window.partitionBy("file").orderBy("block")
    summaries = lines.groupBy(_BLOCK).agg(max_by("readings", "position").alias("last"))
    exit_state = col("states")[_OUTSIDE]
    states_df = _compose_transitions(
        summaries.withColumn("exits", last_line["after"]), file_window
    ).withColumn("entry", lag(exit_state, default=_OUTSIDE).over(file_window))
    line_state = last_line[col("entry")]
    record_count = line_state["records_before"] + line_state["ends_record"].cast("int")
    return states_df.select(
        *_BLOCK,
        "entry",
        (F.sum(record_count).over(file_window) - record_count).alias("records_before"),
        ((exit_state == _INSIDE) & lead("block").over(file_window).isNull()).alias(
            "unclosed"
        ),
    )


def _compose_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``states``, the cumulative result of the ``exits`` transitions through each row.

    Both arrays are indexed by starting state. A transition preserves the state, flips it, or resets
    it to a constant. The current state is therefore the last reset value with later flips applied.
    """
    from_outside, from_inside = (col("exits")[state] for state in _STATES)
    flips = col("flips")
    flips_df = transitions.withColumn(
        "flips", count(when(from_outside > from_inside, 1)).over(window)
    )
    last_reset = last(
        when(from_outside == from_inside, from_outside + flips), True
    ).over(window)
    states = [
        ((coalesce(last_reset, lit(state)) + flips) % 2).cast("int")
        for state in _STATES
    ]
    return flips_df.withColumn("states", array(states))
