"""Score a corpus with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root uses add-one smoothing over the vocabulary plus one unknown token. Every other node discounts its counts and
assigns the freed probability mass to its parent, which is the context without its earliest word. A node is retained
if its distribution diverges enough from its parent's, and each token is scored by the longest retained suffix of its
context.

The tree is as large as the corpus, so it is never materialized on a single machine:

1. Tokenize the texts once into blocks (see `token_blocks`).
2. Use Spark to count next-token frequencies for the small set of contexts at the top of the tree (see `trunk`).
3. Partition all tokens by their context outside the trunk, which spreads a frequent word over many groups. Each group
   is joined to the trunk counts for its own tokens, builds and prunes its subtrees (see `branches`), and scores them.
4. Sum the scores per text.

Each token is therefore shuffled only once, for both training and scoring. Tokens with the same source block and target
group are packed into one row of binary-encoded NumPy arrays, which avoids Spark's per-row and per-value overhead.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from snapferry.llm.branches import (
    ContextLevel,
    TreeSettings,
    predict_from_longest_context,
    factorize,
)
from snapferry.llm.tasks import list_array, mark_run_starts, sanitize_text
from snapferry.llm.token_blocks import (
    NO_WORD,
    TokenBlock,
    map_token_blocks,
    write_token_blocks,
    list_block_documents,
)
from snapferry.llm.trunk import (
    ROOT,
    TrunkModel,
    find_trunk,
    fit_trunk,
    compute_sample_rate,
)
from snapferry.llm.words import strings_to_bytes, bytes_to_strings
from snapferry.operators.relational import union_all
from snapferry.runtime import SHUFFLE_CLEANUP_CONF, ScratchDir, clone_session

_METRIC_COLUMNS = ("n_known", "base_score", "score")
_PARTIAL_SUMS_SCHEMA = "block long, places array<int>, n_known array<int>, base_score array<double>, score array<double>"
_SUMS_SCHEMA = "block long, place int, n_known long, base_score double, score double"


def score_by_suffix_tree(
    docs: DataFrame,
    learn_from: Column | bool = True,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train a tree with exact counts on the rows where `learn_from` is true, then score the `text` of every row.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score. n_known counts the tokens seen in training.
    score is the text's log10 probability, and base_score is the same under the root (unigram) model alone. To train on
    one corpus and score another, pass their union and a column that identifies the training rows.

    A null text is treated as empty and contains only the end token. Rows with a duplicate or null doc_id are processed
    like any other row, and extra columns are ignored. A context exactly at a threshold is retained. With no training
    rows, the vocabulary is empty and every text has probability 1. Empty input produces empty output.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"),
        sanitize_text().alias("text"),
        lit(learn_from).eqNullSafe(True).alias("learned"),
    )
    spark = clone_session(docs.sparkSession, {SHUFFLE_CLEANUP_CONF: "true"})
    with ScratchDir(spark, "suffix-tree") as scratch:
        blocks = write_token_blocks(
            texts, scratch, compute_sample_rate(settings), settings.max_depth
        )
        model, counts = fit_trunk(
            blocks, find_trunk(blocks, settings), settings, scratch
        )
        broadcast_model = spark.sparkContext.broadcast(model)
        groups = range(model.trunk.n_groups)
        groups_per_pass = max(
            math.ceil(len(groups) / settings.passes),
            spark.sparkContext.defaultParallelism,
        )
        passes = [
            groups[start : start + groups_per_pass]
            for start in groups[::groups_per_pass]
        ]
        partial_sums = [
            scratch.save(_score_groups(blocks, counts, broadcast_model, group_ids))
            for group_ids in passes
        ]
        by_text = union_all([list_block_documents(blocks), *partial_sums]).groupBy(
            "block", "place"
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("n_tokens", *_METRIC_COLUMNS))
        sums = by_text.agg(F.max("doc_id").alias("doc_id"), *sum_exprs)
        train_tokens = lit(int(model.totals[ROOT])).cast("bigint").alias("train_tokens")
        scores = sums.select(
            "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score"
        )
        return ScratchDir(docs.sparkSession, "tree-scores").save(scores)


def grouped_tokens(
    blocks: DataFrame, model: Broadcast[TrunkModel], groups: range
) -> GroupedData:
    """Return the tokens in `groups` with their contexts, one group per partition."""
    binary_columns = [
        "places",
        "learned",
        "stems",
        "tokens",
        *_word_columns(model.value.settings),
    ]
    schema = ", ".join(
        ["group int", "block long", *(f"{name} binary" for name in binary_columns)]
    )
    tokens = map_token_blocks(blocks, partial(_tokens_by_group, model, groups), schema)
    return tokens.repartitionById(len(groups), "group").groupBy("group")


def _score_groups(
    blocks: DataFrame, counts: DataFrame, model: Broadcast[TrunkModel], groups: range
) -> DataFrame:
    """Return per-text partial sums for the tokens in `groups`: block, place and the `_METRIC_COLUMNS`."""

    def get_lookup_keys(tokens: pa.Table) -> pa.Table:
        entries = pd.unique(
            model.value.trunk.entries(
                _unpack_binary(tokens, "stems", np.int32),
                _unpack_binary(tokens, "tokens"),
            )
        )
        return pa.table(
            {"group": pa.repeat(tokens["group"][0], len(entries)), "entry": entries}
        )

    def score_tokens(tokens: pa.Table, group_counts: pa.Table) -> pa.Table:
        return _score_group(model.value, tokens, group_counts)

    tokens = grouped_tokens(blocks, model, groups)
    # Safe to broadcast: this is at most the whole trunk, whose size is bounded.
    nodes = blocks.sparkSession.createDataFrame(
        pa.table({"node": model.value.trunk.nodes_for(groups)})
    )
    node_counts = counts.join(broadcast(nodes), "node", "left_semi").select(
        "entry", "count"
    )
    group_counts = tokens.applyInArrow(get_lookup_keys, "group int, entry long").join(
        node_counts, "entry"
    )
    cogrouped = tokens.cogroup(
        group_counts.repartitionById(len(groups), "group").groupBy("group")
    )
    return (
        cogrouped.applyInArrow(score_tokens, _PARTIAL_SUMS_SCHEMA)
        .groupBy("block")
        .applyInArrow(_sum_by_text, _SUMS_SCHEMA)
    )


def _word_columns(settings: TreeSettings) -> list[str]:
    return [f"words_{step}" for step in range(1, settings.max_depth + 1)]


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(table[name]).to_numpy()


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `values` at `offsets` and encode each slice as one binary value."""
    return bytes_to_strings(values.view(np.uint8), offsets * values.itemsize).view(
        pa.binary()
    )


def _unpack_binary(
    table: pa.Table, name: str, dtype: type[np.generic] = np.int64
) -> np.ndarray:
    """Decode a column produced by `_pack_binary` into a single NumPy array."""
    return np.concatenate(
        [strings_to_bytes(chunk)[0] for chunk in table[name].chunks]
    ).view(dtype)


def _tokens_by_group(
    model: Broadcast[TrunkModel], group_range: range, number: int, block: TokenBlock
) -> pa.RecordBatch:
    """Pack the block's tokens and the words before their stems, one row per group in `group_range`.

    A stem is the part of a token's context that is in the trunk. Groups are renumbered from 0.
    """
    trunk = model.value.trunk
    settings = model.value.settings

    def in_group_range(groups: np.ndarray) -> np.ndarray:
        return (groups >= group_range.start) & (groups < group_range.stop)

    # Filter early: if the preceding word is not in the trunk, it alone determines the token's group.
    is_candidate = (trunk.nodes_of(block.words) > ROOT) | in_group_range(
        trunk.groups(ROOT, block.words)
    )
    positions = np.flatnonzero(np.roll(is_candidate.take(block.codes), 1))
    stems = trunk.stems(block, positions)
    depths = trunk.depths[stems]
    branch_keys = _words_before_stems(block, positions, depths + 1, settings)
    # A context that ends inside the trunk has nothing left to count, so salt its key: any group of its stem works.
    trunk_only = np.flatnonzero(branch_keys == NO_WORD)
    branch_keys[trunk_only] = np.random.default_rng(number).integers(
        2**32, size=len(trunk_only)
    )
    groups = trunk.groups(stems, branch_keys)

    indices = np.flatnonzero(in_group_range(groups))
    indices = np.sort(groups[indices].astype(np.int64) << 32 | indices) & 0xFFFFFFFF
    positions, stems, depths, groups = (
        positions[indices],
        stems[indices],
        depths[indices],
        groups[indices] - group_range.start,
    )
    text_ids = block.texts[positions]
    columns = {
        "places": text_ids,
        "learned": block.learned[text_ids],
        "stems": stems,
        "tokens": block.before(positions, 0),
    }
    for step, name in enumerate(_word_columns(settings), 1):
        columns[name] = _words_before_stems(block, positions, depths + step, settings)
    starts = np.flatnonzero(mark_run_starts(groups))
    columns = {
        name: _pack_binary(values, np.append(starts, len(positions)))
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"group": groups[starts], "block": np.full(len(starts), number), **columns}
    )


def _words_before_stems(
    block: TokenBlock,
    positions: np.ndarray,
    distances: np.ndarray,
    settings: TreeSettings,
) -> np.ndarray:
    return np.where(
        distances <= settings.max_depth, block.before(positions, distances), NO_WORD
    )


def _score_group(model: TrunkModel, table: pa.Table, counts: pa.Table) -> pa.Table:
    """Score a group's tokens. Return one row per block with partial sums for the texts that have tokens in the group."""
    stems = _unpack_binary(table, "stems", np.int32)
    text_ids = _unpack_binary(table, "places", np.int32)
    tokens = _unpack_binary(table, "tokens")
    entries, unique_indices = factorize(tokens ^ stems)
    trunk_preds = model.predict(stems[unique_indices], tokens[unique_indices], counts)
    level = ContextLevel(
        np.arange(len(tokens)),
        stems,
        entries,
        trunk_preds.at_stem,
        trunk_preds.left_out,
    )
    words = (_unpack_binary(table, name) for name in _word_columns(model.settings))
    train_mask = _unpack_binary(table, "learned", np.bool_)
    probs = predict_from_longest_context(
        level,
        trunk_preds.at_longest_retained[entries],
        words,
        train_mask,
        model.settings,
    )
    metrics = (
        trunk_preds.known[entries].astype(np.int32),
        np.log10(trunk_preds.at_root)[entries],
        np.log10(probs),
    )

    row_indices = np.repeat(
        np.arange(len(table)),
        pc.binary_length(table["places"]).to_numpy() // text_ids.itemsize,
    )
    starts = np.flatnonzero(mark_run_starts(row_indices, text_ids))
    columns = [
        text_ids[starts],
        *(np.add.reduceat(values, starts, dtype=values.dtype) for values in metrics),
    ]
    offsets = np.searchsorted(row_indices[starts], np.arange(len(table) + 1))
    return pa.table(
        [table["block"], *(list_array(column, offsets) for column in columns)],
        ["block", "places", *_METRIC_COLUMNS],
    )


def _sum_by_text(partial_sums: pa.Table) -> pa.Table:
    """Aggregate the groups' partial sums for each text in one block."""
    codes, text_ids = pd.factorize(_flatten_column(partial_sums, "places"))
    n_known, base_score, score = (
        np.bincount(codes, _flatten_column(partial_sums, name))
        for name in _METRIC_COLUMNS
    )
    block = pa.repeat(partial_sums["block"][0], len(text_ids))
    return pa.table(
        [block, text_ids, n_known.astype(np.int64), base_score, score],
        ["block", "place", *_METRIC_COLUMNS],
    )
