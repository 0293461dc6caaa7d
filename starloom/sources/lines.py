"""Detecting record boundaries in a CSV file whose blocks of lines are read by different tasks.

A task can't know whether its block starts inside a quoted field, so it tracks the quote state for
both cases. A summary table with one row per block then resolves the actual start state. Quoting
rules match `functions.csv`, so a file yields the same records as when it is read whole.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.functions import csv
from starloom.functions.measures import zero_if_null
from starloom.operators.joins import lookup, union_all
from starloom.session import materialize

BLOCK_KEY = ("file_id", "block")
RECORD_KEY = ("file_id", "record_no")

# Quote state at the start or end of a line or block. Array columns are indexed by start state.
OUTSIDE, INSIDE = STATES = (0, 1)


def number_records(lines: DataFrame) -> DataFrame:
    """Assign line and record numbers to each line, and flag single-line records as `is_whole`.

    `lines` has `file_id`, `block` and `line`, and must still be in read order. `line_no` is the
    position in the file, and `record_no` is the `line_no` of the record's first line.
    """
    line_states = materialize(_track_state_within_blocks(lines), "lines")
    resolved_lines = lookup(
        line_states,
        materialize(_resolve_block_states(line_states), "block_starts"),
        *BLOCK_KEY,
    )
    line_no = _file_line_number(F.col("line_no"))
    # An unclosed quote is literal text, so no field extends past the last closing quote.
    is_continuation = (_select_by_start_state("starts") == INSIDE) & (
        line_no <= F.col("last_closer")
    )
    has_continuation = (_select_by_start_state("ends") == INSIDE) & (
        line_no < F.col("last_closer")
    )
    first_line = F.coalesce(
        _file_line_number(_select_by_start_state("begun")), "begun_earlier"
    )
    return resolved_lines.select(
        "file_id",
        "line",
        line_no.alias("line_no"),
        F.when(is_continuation, first_line).otherwise(line_no).alias("record_no"),
        (~is_continuation & ~has_continuation).alias("is_whole"),
        F.col("line").isin("", "\r").alias("is_empty"),
    )


def assemble_records(numbered_lines: DataFrame) -> DataFrame:
    """Assemble lines into records, dropping empty records. Only multiline records are shuffled."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    fragments = numbered_lines.filter(~F.col("is_whole"))
    multiline_records = fragments.groupBy(*RECORD_KEY).agg(
        F.array_join(sorted_lines, "\n").alias("line")
    )
    records = union_all(
        [
            numbered_lines.filter(F.col("is_whole") & ~F.col("is_empty")),
            multiline_records,
        ]
    )
    return records.select(
        *RECORD_KEY, _strip_carriage_return(F.col("line")).alias("record")
    )


def get_first_records(numbered_lines: DataFrame) -> DataFrame:
    """Return the first record of each file, as produced by `assemble_records`."""
    non_empty_lines = numbered_lines.filter(~F.col("is_empty"))
    first_record_keys = non_empty_lines.groupBy("file_id").agg(
        F.min("record_no").alias("record_no")
    )
    return assemble_records(
        lookup(
            numbered_lines,
            materialize(first_record_keys, "firsts"),
            *RECORD_KEY,
            how="left_semi",
        )
    )


def _track_state_within_blocks(lines: DataFrame) -> DataFrame:
    """Track each line's quote state for both possible start states of its block.

    `starts` and `ends` hold the state before and after the line. `begun` holds the block-relative
    number of the line on which its record starts.
    """
    line = F.col("line")
    block_window = Window.partitionBy(*BLOCK_KEY).orderBy("read_no")
    line_variants = (line, F.concat(F.lit('"'), line))
    transitions = F.array(
        *(csv.ends_inside_quotes(text).cast("int") for text in line_variants)
    )
    with_transitions = lines.withColumns(
        {"read_no": F.monotonically_increasing_id(), "moves": transitions}
    )
    line_states = with_transitions.withColumns(
        {
            "line_no": F.row_number().over(block_window),
            "starts": F.array(
                *(_state_before(block_window, start) for start in STATES)
            ),
        }
    )
    start_states = [F.col("starts")[start] for start in STATES]
    record_starts = (
        F.max(F.when(state == OUTSIDE, F.col("line_no"))).over(block_window)
        for state in start_states
    )
    end_states = (F.col("moves")[state] for state in start_states)
    return line_states.withColumns(
        {"begun": F.array(*record_starts), "ends": F.array(*end_states)}
    )


def _resolve_block_states(line_states: DataFrame) -> DataFrame:
    """Resolve each block's actual `start` state, line offset and other file-level context."""
    last_line = F.max(F.struct("line_no", "ends", "begun"))
    blocks = line_states.groupBy(*BLOCK_KEY).agg(
        F.count("*").alias("lines"),
        last_line["ends"].alias("moves"),
        last_line["begun"].alias("begun"),
        F.max(F.when(csv.can_close_quotes("line"), F.col("line_no"))).alias("closer"),
    )
    file_window = Window.partitionBy("file_id")
    ordered_window = file_window.orderBy("block")
    preceding_blocks = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    block_states = blocks.withColumns(
        {
            "start": _state_before(ordered_window, OUTSIDE),
            "lines_before": zero_if_null(F.sum("lines").over(preceding_blocks)),
        }
    )
    return block_states.select(
        *BLOCK_KEY,
        "start",
        "lines_before",
        F.max(_file_line_number(_select_by_start_state("begun")))
        .over(preceding_blocks)
        .alias("begun_earlier"),
        zero_if_null(F.max(_file_line_number(F.col("closer"))).over(file_window)).alias(
            "last_closer"
        ),
    )


def _state_before(window: WindowSpec, initial_state: int) -> Column:
    """Compute the quote state before each row from the state transitions in `moves`.

    A transition preserves the state, flips it, or resets it to a fixed value. The state is
    therefore the value of the last reset, inverted once for each flip since.
    """
    from_outside, from_inside = (F.col("moves")[state] for state in STATES)
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    flips = F.count_if(from_outside > from_inside).over(preceding_rows)
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside + flips), ignorenulls=True
    )
    return (
        (F.coalesce(last_reset.over(preceding_rows), F.lit(initial_state)) + flips) % 2
    ).cast("int")


def _select_by_start_state(column: str) -> Column:
    return F.col(column)[F.col("start")]


def _file_line_number(line_no: Column) -> Column:
    return F.col("lines_before") + line_no


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
