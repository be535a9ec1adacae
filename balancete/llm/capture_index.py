"""Sort captures from any number of archives by URL key and timestamp with an external merge sort.

Each task sorts its index lines into runs and range-partitions them at shared splitters. Each shard
then does a k-way merge of its run segments with a loser tree, buffering one small block per run.
Blocks arrive in exactly the order the merge consumes them, following the forecasting rule (Knuth,
The Art of Computer Programming, sections 5.4.1 and 5.4.6).
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.llm.tables import materialize
from balancete.llm.tasks import map_rows, get_shuffle_partitions
from balancete.llm.urls import url_key

RUN_LINES = 200_000
BLOCK_LINES = 128

_SAMPLES_PER_SHARD = 30
_BLOCK_SCHEMA = "shard int, after string, run long, rest int, lines array<string>"
_LINE_PATTERN = r"(?s)^(\S*) (\S*) (.*)"


def build_capture_histories(
    records_df: DataFrame,
    n_shards: int | None = None,
    *,
    run_lines: int = RUN_LINES,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Sort records with a ``url`` and an ISO ``date``, and number each URL's captures.

    The result has the input columns plus ``url_key``, ``timestamp``, ``shard``, ``position`` and a
    1-based ``capture_no``. Shard and position give a global order by key, timestamp, then remaining
    values, so duplicate rows are adjacent. A URL without a key gets the key ``-``, and null dates
    sort first. The history of a frequently captured URL can span any number of shards.
    """
    records_df = records_df.drop(
        "url_key", "timestamp", "shard", "position", "capture_no"
    )
    merged_df = materialize(
        merge_lines(to_cdxj_lines(records_df), n_shards, run_lines, block_lines),
        "captures",
    )
    keyed_df = merged_df.withColumn("url_key", F.substring_index("line", " ", 1))

    # One row for each shard's last URL, so the broadcast size is bounded by the number of shards.
    last_capture = F.max_by(F.struct("url_key", "seen"), "position").alias("last")
    running_count = F.sum("last.seen").over(
        Window.partitionBy("last.url_key").orderBy("shard")
    )
    offsets_df = (
        keyed_df.groupBy("shard")
        .agg(last_capture)
        .select(
            (F.col("shard") + 1).alias("shard"),
            "last.url_key",
            running_count.alias("earlier"),
        )
    )
    entry = F.from_json(F.regexp_extract("line", _LINE_PATTERN, 3), records_df.schema)
    joined_df = keyed_df.join(F.broadcast(offsets_df), ["shard", "url_key"], "left")
    return joined_df.withColumn("entry", entry).select(
        "entry.*",
        "url_key",
        F.regexp_extract("line", _LINE_PATTERN, 2).alias("timestamp"),
        "shard",
        "position",
        F.expr("seen + coalesce(earlier, 0)").alias("capture_no"),
    )


def to_cdxj_lines(records_df: DataFrame) -> DataFrame:
    """Serialize each record as a CDXJ ``line``: URL key, digits-only timestamp and JSON payload."""
    key = F.regexp_replace(
        F.coalesce(url_key(F.col("url")), F.lit("-")), r"[\x00-\x20]", "%20"
    )
    timestamp = F.regexp_replace(F.coalesce("date", F.lit("")), r"\D", "")
    return records_df.select(
        F.concat_ws(" ", key, timestamp, F.to_json(F.struct("*"))).alias("line")
    )


def merge_lines(
    lines_df: DataFrame,
    n_shards: int | None = None,
    run_lines: int = RUN_LINES,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Sort by ``line``, adding ``shard`` and the per-shard ``position`` and key count ``seen``.

    ``seen`` is a running count. There are at most ``n_shards`` shards (default: the number of
    shuffle partitions), and none between the first and the last is empty.
    """
    n_shards = n_shards or get_shuffle_partitions(lines_df)
    lines_df = materialize(lines_df, "capture-lines")
    splitters = _sample_shard_boundaries(lines_df, n_shards)
    build_blocks = partial(
        _build_run_blocks,
        splitters=splitters,
        run_lines=run_lines,
        block_lines=block_lines,
    )
    blocks_df = map_rows(lines_df, build_blocks, _BLOCK_SCHEMA).repartitionById(
        n_shards, "shard"
    )
    sorted_df = blocks_df.sortWithinPartitions("shard", "after", "run", F.desc("rest"))
    return map_rows(
        sorted_df, _merge_shards, "shard int, position long, seen long, line string"
    )


def merge_sorted(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """Merge sorted runs with a loser tree. The merge is stable: ties go to the earlier run.

    Each internal node stores the run that lost its comparison, so advancing the winning run takes
    one comparison per level on the path from its leaf to the root.
    """
    k = len(runs)
    heads = [_next_merge_key(run, run_index) for run_index, run in enumerate(runs)]
    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in reversed(range(1, k)):
        child_winners = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = sorted(child_winners, key=heads.__getitem__)

    winner = winners[1] if k else None
    while k and not heads[winner][0]:
        yield heads[winner][1]
        heads[winner] = _next_merge_key(runs[winner], winner)
        node = (k + winner) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def _next_merge_key(run: Iterator[str], run_index: int) -> tuple[bool, str, int]:
    line = next(run, None)
    return line is None, line or "", run_index


def _sample_shard_boundaries(lines_df: DataFrame, n_shards: int) -> list[str]:
    fraction = min(1.0, _SAMPLES_PER_SHARD * n_shards / max(lines_df.count(), 1))
    sample = sorted(row.line for row in lines_df.sample(fraction, seed=0).collect())
    return sorted(
        {sample[len(sample) * i // n_shards] for i in range(1, n_shards) if sample}
    )


def _build_run_blocks(
    rows: Iterable[tuple], splitters: Sequence[str], run_lines: int, block_lines: int
) -> Iterator[tuple]:
    """Sort lines into runs and yield each shard's segment of each run in blocks.

    Within a segment, ``after`` is the line before the block and ``rest`` counts the lines after it.
    """
    lines = (line for (line,) in rows)
    run_id = TaskContext.get().partitionId() << 32
    while run := sorted(islice(lines, run_lines)):
        run_id += 1
        shard_offsets = [
            0,
            *(bisect_left(run, splitter) for splitter in splitters),
            len(run),
        ]
        for shard, (shard_start, shard_end) in enumerate(pairwise(shard_offsets)):
            for start in range(shard_start, shard_end, block_lines):
                stop = min(start + block_lines, shard_end)
                prev_line = run[start - 1] if start > shard_start else None
                yield shard, prev_line, run_id, shard_end - stop, run[start:stop]


def _merge_shards(rows: Iterable[tuple]) -> Iterator[tuple]:
    for shard, blocks in groupby(rows, itemgetter(0)):
        merged = enumerate(merge_sorted(_open_runs(blocks)))
        for _, history in groupby(
            merged, lambda indexed_line: indexed_line[1].partition(" ")[0]
        ):
            for running_count, (position, line) in enumerate(history, 1):
                yield shard, position, running_count, line


def _open_runs(blocks: Iterator[tuple]) -> list[Iterator[str]]:
    """Create an iterator for each run from its first block.

    Blocks are ordered so that the next one always belongs to the run that just emptied its buffer.
    """

    def iter_run(n_remaining: int, lines: list[str]) -> Iterator[str]:
        yield from lines
        while n_remaining:
            *_, n_remaining, lines = next(remaining_blocks)
            yield from lines

    runs, remaining_blocks = [], blocks
    for block in blocks:
        _, prev_line, _, n_remaining, lines = block
        if prev_line is not None:
            remaining_blocks = chain([block], blocks)
            break
        runs.append(iter_run(n_remaining, lines))
    return runs
