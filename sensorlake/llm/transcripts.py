"""Recover who speaks in chat transcripts, and render them as canonical turns.

A hidden Markov model has the roles as states.  It sees each message's speaker marker ("User:", "[bot]")
and features of its lines.  Viterbi's algorithm finds the likeliest roles of a whole conversation, so a
message without a marker gets its role from its neighbours.

Long conversations are cut into blocks of consecutive messages.  A block is first summed up as the best
score between each pair of roles; those small sums are chained along the conversation; then all blocks
find their own part of the path at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.staging import scratch_path, stage

ROLES = ["system", "user", "assistant"]
BLOCK_MESSAGES = 1000
#: A word before a colon, perhaps in brackets or stars; "http://" is none.
MARKER = r"^\s*[\[(<*]*(\p{L}[\p{L}\p{N}_-]*)[\])>*]*:(?!//)"
#: The same for Python's regular expressions.
MARKER_SIGNS = r"^\s*[\[(<*]*[^\W\d_][\w-]*[\])>*]*:(?!//)"
#: A marker names a speaker if one role has this share of its messages, with one more of another role added.
SPEAKER_SHARE = 0.75
#: Features with few values.  Markers, of which there may be any number, have a table of their own.
FEATURES = ("length", "lines", "question")
NO_ID = -(1 << 63)


def observed(text: Column) -> dict[str, Column]:
    """Marker and features of a message; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return {
        "marker": F.lower(F.regexp_extract(text, MARKER, 1)),
        "length": F.floor(F.log2(F.length(text) + 1)).cast("string"),
        "lines": F.least(F.regexp_count(text, F.lit("\n")), F.lit(5)).cast("string"),
        "question": F.rtrim(text).endswith("?").cast("string"),
    }


def log_shares(counts: np.ndarray) -> np.ndarray:
    return np.log(counts / counts.sum(-1, keepdims=True))


class Model:
    """Log probabilities of a conversation's first role, of the role after another, and of each value of
    each feature by role.  Unseen values share one more occurrence.

    ``markers`` is the folder of a table with all markers seen: ``told``, their log probabilities by role, and whether
    they name a ``speaker``.  ``unseen`` has the log probabilities of any other marker."""

    def __init__(self, steps: dict[tuple, int], values: dict[str, dict[tuple, int]], markers: str = "", unseen: list[float] = ()):
        self.markers, self.unseen = markers, list(unseen)
        k = len(ROLES)
        moves = np.ones((k + 1, k))
        for (before, role), n in steps.items():
            moves[ROLES.index(before) if before else k, ROLES.index(role)] += n
        *self.moves, self.first = log_shares(moves)
        self.moves, self.emits = np.array(self.moves), {}
        for feature, seen in values.items():
            known = sorted({value for value, _ in seen})
            counts = np.ones((k, len(known) + 1))
            for (value, role), n in seen.items():
                counts[ROLES.index(role), known.index(value)] += n
            self.emits[feature] = dict(zip([*known, None], log_shares(counts).T))

    def emit(self, features: tuple, told: np.ndarray) -> np.ndarray:
        return told + sum(table.get(value, table[None]) for value, table in zip(features, self.emits.values()))

    def best(self, start: np.ndarray, emits: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Best score of each last role, and for each later message the best role before each role."""
        score, back = start + emits[0], []
        for emit in emits[1:]:
            steps = score[:, None] + self.moves
            back.append(steps.argmax(0))
            score = steps.max(0) + emit
        return score, back

    def roles(self, start: np.ndarray, end: np.ndarray, emits: list[np.ndarray]) -> list[str]:
        """The likeliest roles, given what the messages before and after add to the first and last role."""
        score, back = self.best(start, emits)
        path = [int((score + end).argmax())]
        for before in reversed(back):
            path.append(int(before[path[-1]]))
        return [ROLES[role] for role in reversed(path)]


def _prepared(messages: DataFrame) -> DataFrame:
    """Messages with their features.  Missing conversation ids count as one conversation, missing positions as -1."""
    return messages.select(F.coalesce("conv_id", F.lit(NO_ID)).alias("conv_id"), F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"),
                           F.coalesce("text", F.lit("")).alias("text"), *[c for c in ("role",) if c in messages.columns],
                           *[c.alias(name) for name, c in observed(F.col("text")).items()])


def _learn_markers(rows: DataFrame) -> tuple[str, list[float]]:
    """Write the table of markers that :class:`Model` describes; its folder, and what any other marker tells."""
    counts = stage(rows.groupBy("marker").pivot("role", ROLES).count().fillna(0), "marker_counts")
    totals = counts.agg(F.count(F.lit(1)).alias("markers"), *[F.coalesce(F.sum(role), F.lit(0)).alias(role) for role in ROLES]).first()
    sizes = {role: totals[role] + totals["markers"] + 1 for role in ROLES}
    path = scratch_path(rows.sparkSession, "markers")
    counts.select("marker", F.array(*[F.log((F.col(role) + 1) / sizes[role]) for role in ROLES]).alias("told"),
                  (F.greatest(*ROLES) / (sum(F.col(role) for role in ROLES) + 1) >= SPEAKER_SHARE).alias("speaker")).write.parquet(path)
    return path, [-float(np.log(sizes[role])) for role in ROLES]


def learn(messages: DataFrame) -> Model:
    """Learn from messages (conv_id, turn, text) whose ``role`` is known; others are left out."""
    rows = _prepared(messages).where(F.col("role").isin(ROLES))
    # Where turns repeat, each message counts once, shared out over the roles of the turn before.
    own = rows.groupBy("conv_id", "turn").agg(*[F.count_if(F.col("role") == role).alias(role) for role in ROLES])
    before = own.select("conv_id", (F.col("turn") + 1).alias("turn"), F.struct(*ROLES).alias("before"))
    n_before = sum(F.col(f"before.{role}") for role in ROLES)
    sums = {(None, role): F.sum(F.when(F.col("before").isNull(), F.col(role))) for role in ROLES} | {
        (last, role): F.sum(F.col(role) * F.col(f"before.{last}") / n_before) for last in ROLES for role in ROLES}
    steps = own.join(before, ["conv_id", "turn"], "left").agg(*[n.alias(f"n{i}") for i, n in enumerate(sums.values())]).first()
    values = {}
    for feature in FEATURES:
        counts = rows.groupBy(feature).pivot("role", ROLES).count().fillna(0).collect()
        values[feature] = {(r[feature], role): r[role] for r in counts for role in ROLES}
    return Model({step: n or 0 for step, n in zip(sums, steps)}, values, *_learn_markers(rows))


def in_blocks(messages: DataFrame) -> DataFrame:
    """Stored messages with their features, position and block.

    Positions follow conversation and turn over the whole cluster, and a conversation's messages in one block are
    ``BLOCK_MESSAGES`` at most, however often it repeats a turn.  Equal messages are told apart by where they were
    read, so that they too are dealt over all tasks.
    """
    order = ["conv_id", "turn", "text_hash", "read_at"]
    keyed = messages.select(F.coalesce("conv_id", F.lit(NO_ID)).alias("conv_id"), F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"), "text",
                            F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("read_at"))
    placed = keyed.repartitionByRange(*order).sortWithinPartitions(*order) \
        .select("conv_id", "turn", "text", F.monotonically_increasing_id().alias("position"))
    return stage(placed.select("conv_id", "turn", F.coalesce("text", F.lit("")).alias("text"), "position",
                               F.expr(f"position div {BLOCK_MESSAGES}").alias("block"),
                               *[c.alias(name) for name, c in observed(F.col("text")).items()]), "messages")


def _grouped(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[tuple, list]]:
    """Consecutive rows with equal keys, also across batches."""
    held, key = [], None
    for batch in batches:
        for row in batch.itertuples(index=False):
            now = tuple(getattr(row, k) for k in keys)
            if held and now != key:
                yield key, held
                held = []
            held.append(row)
            key = now
    if held:
        yield key, held


def _frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    while part := list(islice(rows, 10_000)):
        yield pd.DataFrame(part, columns=columns)


def turns(messages: DataFrame, model: Model) -> DataFrame:
    """conv_id, turn, role and the rendered turn of every message.

    One row for each row of ``messages``, repeated ones too; other columns are ignored.  Null texts count as
    empty.  Where two paths are equally likely, each message still gets a role of a likeliest path.  The rendered turn
    leaves out its marker if that names a speaker; other openings, such as "Note:", belong to the text.
    """
    markers = messages.sparkSession.read.parquet(model.markers)
    stored = in_blocks(messages).join(markers, "marker", "left") \
        .withColumn("told", F.coalesce("told", F.array(*map(F.lit, model.unseen)))) \
        .withColumn("speaker", F.coalesce("speaker", F.lit(False))).drop("marker")
    ordered = stored.drop("turn", "text").repartition("conv_id", "block").sortWithinPartitions("conv_id", "position")

    def emits(rows: list) -> list[np.ndarray]:
        return [model.emit(tuple(getattr(row, f) for f in FEATURES), row.told) for row in rows]

    def sum_up(batches):
        closed = np.where(np.eye(len(ROLES)) > 0, 0.0, -np.inf)
        yield from _frames(((*key, np.concatenate([model.best(start, seen)[0] for start in closed]))
                            for key, rows in _grouped(batches, ["conv_id", "block"]) for seen in [emits(rows)]),
                           ["conv_id", "block", "sums"])

    def chain(batches):
        def ends():
            for (conversation,), rows in _grouped(batches, ["conv_id"]):
                sums = [np.reshape(row.sums, (len(ROLES), -1)) for row in rows]
                starts, after = [model.first], [np.zeros(len(ROLES))]
                for own in sums[:-1]:
                    starts.append(((starts[-1][:, None] + own).max(0)[:, None] + model.moves).max(0))
                for own in reversed(sums[1:]):
                    after.append((model.moves + (own + after[-1]).max(1)).max(1))
                for row, start, end in zip(rows, starts, reversed(after)):
                    yield conversation, row.block, start, end
        yield from _frames(ends(), ["conv_id", "block", "before", "after"])

    def render(batches):
        def rendered():
            for _, rows in _grouped(batches, ["conv_id", "block"]):
                for row, role in zip(rows, model.roles(np.array(rows[0].before), np.array(rows[0].after), emits(rows))):
                    text = re.sub(MARKER_SIGNS, "", row.text, count=1) if row.speaker else row.text
                    yield row.conv_id, row.turn, role, f"<|{role}|>\n{text.strip()}\n<|end|>"
        yield from _frames(rendered(), ["conv_id", "turn", "role", "rendered"])

    sums = ordered.mapInPandas(sum_up, "conv_id long, block long, sums array<double>")
    borders = sums.repartition("conv_id").sortWithinPartitions("conv_id", "block") \
        .mapInPandas(chain, "conv_id long, block long, before array<double>, after array<double>")
    return stored.join(borders, ["conv_id", "block"]).repartition("conv_id", "block") \
        .sortWithinPartitions("conv_id", "position") \
        .mapInPandas(render, "conv_id long, turn long, role string, rendered string") \
        .withColumn("conv_id", F.nullif("conv_id", F.lit(NO_ID)))
