"""Backfill of retraining trigger times from recorded file arrivals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.times import MICROS_PER_SECOND, floor_divide
from millwright.operators.arrivals import (
    POLL_SECONDS,
    RETRAIN_THRESHOLD,
    filter_data_files,
)
from millwright.settings import get_shuffle_partitions

# A block groups up to 2**6 consecutive steps, which bounds the size of the arrays a task aggregates.
_BLOCK_BITS = 6


def compute_retraining_times(
    listing: DataFrame,
    threshold: int = RETRAIN_THRESHOLD,
    poll_seconds: int = POLL_SECONDS,
) -> DataFrame:
    """Return one row per poll that finds at least ``threshold`` pending files and triggers a run.

    Each poll depends on the number of files the previous poll left pending, which is always below
    ``threshold``. A poll can therefore be modelled as a small transition table with one entry per
    possible start state. These tables compose, so a parallel prefix scan over them yields each
    poll's actual start state.
    """
    if threshold < 1:
        raise ValueError("The threshold must be at least one file.")
    interval_micros = poll_seconds * MICROS_PER_SECOND
    next_poll = -floor_divide(-F.unix_micros("arrived_at"), interval_micros)
    files_df = filter_data_files(listing)
    first_poll, last_poll = (
        poll or 0 for poll in files_df.agg(F.min(next_poll), F.max(next_poll)).first()
    )

    def build_transition(pending: Column) -> Column:
        total_pending = pending + F.col("files")
        is_due = total_pending >= threshold
        return _build_state(
            F.when(is_due, 0).otherwise(total_pending),
            is_due.cast("int"),
            F.col("files"),
        )

    transitions = F.transform(
        F.sequence(F.lit(0), F.lit(threshold - 1)), build_transition
    ).alias("outcomes")
    polls_df = files_df.groupBy((next_poll - first_poll).alias("step")).agg(
        F.count("*").alias("files")
    )
    arrival_count = F.col("outcomes")[0]["files"]
    return (
        _with_start_states(polls_df.select("step", transitions), last_poll - first_poll)
        .select(
            (F.col("start.runs") + 1).alias("run_no"),
            F.timestamp_micros((F.col("step") + first_poll) * interval_micros).alias(
                "due_at"
            ),
            (F.col("start.waiting") + arrival_count).alias("new_files"),
            (F.col("start.files") + arrival_count).alias("total_files"),
        )
        .filter(F.col("new_files") >= threshold)
    )


def _with_start_states(steps_df: DataFrame, last_step: int) -> DataFrame:
    """Add each step's ``start`` state, recursively treating blocks of steps as single steps."""
    if last_step == 0:
        return steps_df.withColumn("start", _build_state(0, 0, 0))
    blocks_df = (
        steps_df.withColumn("block", F.shiftright("step", _BLOCK_BITS))
        .repartition(get_shuffle_partitions(steps_df.sparkSession), "block")
        .groupBy("block")
        .agg(
            F.sort_array(F.collect_list(F.struct("step", "outcomes"))).alias("members")
        )
    )
    block_transitions = F.transform(
        F.col("members")[0]["outcomes"],
        lambda _, pending: F.aggregate(
            "members", _build_state(pending, 0, 0), _apply_transition
        ),
    )
    summaries_df = blocks_df.select(
        F.col("block").alias("step"), block_transitions.alias("outcomes")
    )
    block_starts_df = _with_start_states(summaries_df, last_step >> _BLOCK_BITS).select(
        "step", "start"
    )
    states = F.aggregate(
        "members",
        F.array("start"),
        lambda acc, step: F.array_append(
            acc, _apply_transition(F.element_at(acc, -1), step)
        ),
    )
    return (
        blocks_df.join(
            block_starts_df.withColumnRenamed("step", "block").hint("merge"), "block"
        )
        .select(F.inline_outer(F.arrays_zip("members", states.alias("start"))))
        .filter(F.isnotnull("members"))
        .select("members.*", "start")
    )


def _apply_transition(state: Column, step: Column) -> Column:
    transition = F.get(step["outcomes"], state["waiting"].cast("int"))
    return _build_state(
        transition["waiting"],
        state["runs"] + transition["runs"],
        state["files"] + transition["files"],
    )


def _build_state(
    pending: Column | int, runs: Column | int, files: Column | int
) -> Column:
    """Build a state struct with the counts of pending files, runs started and files seen."""
    counts = {"waiting": pending, "runs": runs, "files": files}
    return F.struct(
        *(F.lit(count).cast("bigint").alias(name) for name, count in counts.items())
    )
