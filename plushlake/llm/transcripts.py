"""Recovering the roles of a transcript's turns and rendering them in one chat format.

A hidden Markov model has the roles as states.  It sees each turn's speaker marker, which may be
missing or misspelt, and features of its lines.  What roles look like and follow each other is
counted from the turns with known markers; Viterbi then finds the likeliest roles of the others,
given the known ones of the whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plushlake.llm.storage import saved
from plushlake.llm.tiles import groups

ROLES = ("system", "user", "assistant")
# Other names under which transcripts mark the speakers.
MARKERS = {
    "system": ("system", "instruction", "instructions", "context"),
    "user": ("user", "human", "customer", "question", "q", "prompter"),
    "assistant": ("assistant", "ai", "bot", "gpt", "model", "agent", "answer", "a"),
}
MARKED_LINE = r"^\s*(?:#+\s*|\*\*|<\|)?([A-Za-z]{1,12})(?:\*\*|\|>)?\s*:(?:\*\*)?\s*"
# Where a line begins that names its speaker.
NEXT_MARKED = r"(?i)\n(?=\s*(?:#+\s*|\*\*|<\|)?(?:" + "|".join(n for names in MARKERS.values() for n in names) + r")(?:\*\*|\|>)?\s*:)"
# Rows of the sorted table are decoded in stretches of so many, seeing some more on both sides.
STRETCH, MARGIN = 10_000, 100


def marked_role(marker: Column) -> Column:
    """The role that a speaker marker names, or NULL."""
    name = F.lower(F.trim(marker))
    return F.coalesce(*[F.when(name.isin(*names), F.lit(role)) for role, names in MARKERS.items()])


def split_turns(text: Column) -> Column:
    """The turns of a text in which several lines name their speakers; else the text alone."""
    parts = F.split(text, NEXT_MARKED, -1)
    marked = F.size(F.filter(parts, lambda part: marked_role(F.regexp_extract(part, MARKED_LINE, 1)).isNotNull()))
    return F.when(marked > 1, parts).otherwise(F.array(text))


def line_features(text: Column) -> Column:
    """One number for the length, the lines and the last character of a turn."""
    length = F.least(F.floor(F.log2(F.length(text) + 1)), F.lit(15))
    lines = F.least(F.length(text) - F.length(F.replace(text, F.lit("\n"))), F.lit(3))
    asks = F.when(F.rtrim(text).endswith("?"), 1).otherwise(0)
    return F.coalesce((length * 4 + lines) * 2 + asks, F.lit(0)).cast("int")


@dataclass(frozen=True)
class RoleModel:
    """log chances of the first role, of roles after each other, and of features by role."""

    first: np.ndarray
    after: np.ndarray
    looks: np.ndarray

    def decode(self, marked: list[int], features: list[int], begins: bool) -> np.ndarray:
        """The likeliest roles of successive turns; ``marked`` is a turn's known role, or -1."""
        signs = np.vstack([np.where(np.eye(len(ROLES), dtype=bool), 0, -np.inf), np.zeros(len(ROLES))])
        seen = signs[marked] + self.looks[:, features].T
        best, came = seen[0] + (self.first if begins else 0), np.zeros(seen.shape, np.int64)
        for i in range(1, len(seen)):
            through = best[:, None] + self.after
            came[i] = through.argmax(axis=0)
            best = through.max(axis=0) + seen[i]
        path = np.zeros(len(seen), np.int64)
        path[-1] = best.argmax()
        for i in range(len(seen) - 1, 0, -1):
            path[i - 1] = came[i, path[i]]
        return path


def in_stretches(turns: DataFrame) -> DataFrame:
    """Deal the rows, sorted by conv_id, number, text and part, out to stretches of STRETCH rows.

    Adds place (in the whole order), own (the row's stretch) and stretch: rows within MARGIN of
    another stretch are there too.  Only row counts decide, so a conversation of any length, also
    one without turn numbers, becomes many stretches.
    """
    order = ["conv_id", "number", "text", "id", "part"]
    ranges = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The id tells equal rows apart, so that they too can be dealt out.
    ranged = turns.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    ranged = saved(ranged.drop("id", "text").withColumns({"range": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "sorted-turns")
    # One row per range, so it is always small enough to be sent whole.
    sizes = ranged.groupBy("range").agg(F.count("*").alias("rows"), F.min("at").alias("start"))
    earlier = F.coalesce(F.sum("rows").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = ranged.join(F.broadcast(sizes.select("range", (earlier - F.col("start")).alias("shift"))), "range")
    placed = placed.withColumn("place", F.col("at") + F.col("shift")).drop("range", "at", "shift")
    own, before, after = (F.floor(F.greatest(F.col("place") + shift, F.lit(0)) / STRETCH) for shift in (0, -MARGIN, MARGIN))
    return placed.withColumns({"own": own, "stretch": F.explode(F.array_distinct(F.array(before, own, after)))})


def fit_roles(stretches: DataFrame) -> RoleModel:
    """Count from the turns with known markers in ``stretches``; every event once more than seen."""
    place = {role: i for i, role in enumerate(ROLES)}
    first, after, looks = np.ones(3), np.ones((3, 3)), np.ones((3, 128))
    for role, features, n in stretches.where("marked is not null and own = stretch").groupBy("marked", "features").count().collect():
        looks[place[role], features] += n
    before = F.lag(F.struct("conv_id", "marked")).over(Window.partitionBy("stretch").orderBy("place"))
    follows = F.col("before").isNotNull() & F.col("before.conv_id").eqNullSafe(F.col("conv_id"))
    steps = stretches.select("conv_id", "number", "marked", "own", "stretch", before.alias("before")).where("marked is not null and own = stretch")
    begins = ~F.coalesce(follows, F.lit(False)) & (F.col("number") <= 0)
    steps = steps.groupBy(F.when(follows, F.col("before.marked")).alias("before"), "marked", begins.alias("begins")).count()
    for row in steps.collect():
        if row["before"] is not None:
            after[place[row["before"]], place[row["marked"]]] += row["count"]
        elif row["begins"]:
            first[place[row["marked"]]] += row["count"]
    return RoleModel(np.log(first / first.sum()), np.log(after / after.sum(1, keepdims=True)), np.log(looks / looks.sum(1, keepdims=True)))


def parse_transcripts(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and rendered for every turn in ``turns``.

    turns: conv_id, turn, role (the speaker marker as given), text.  Where role names no speaker,
    a marker can stand at the start of the text, which then loses it; a text with several marked
    lines becomes a turn for each, under the same number.  rendered is the turn as ``<|role|>``,
    its text and ``<|end|>`` on lines of their own.  NULL text counts as empty; rows without a
    turn number come first, repeated numbers stay in the order of their text.  Roles are decoded in
    stretches of STRETCH rows, each seeing MARGIN rows beyond its ends.
    """
    text = F.coalesce("text", F.lit(""))
    given = marked_role(F.col("role"))
    number = F.coalesce("turn", F.lit(-1)).cast("long")
    parts = turns.select(
        "conv_id", "turn", number.alias("number"), given.alias("given"), text.alias("text"), F.monotonically_increasing_id().alias("id"),
        F.posexplode(F.when(given.isNull(), split_turns(text)).otherwise(F.array(text))).alias("part", "said"),
    )
    inline = F.when(F.col("given").isNull(), marked_role(F.regexp_extract("said", MARKED_LINE, 1)))
    body = F.when(inline.isNotNull(), F.regexp_replace("said", MARKED_LINE, "")).otherwise(F.col("said"))
    seen = parts.select(
        "conv_id", "turn", "number", "text", "id", "part", F.coalesce("given", inline).alias("marked"), line_features(body).alias("features"), body.alias("body"),
    )
    stretches = in_stretches(seen)
    model = fit_roles(stretches)
    place = {role: i for i, role in enumerate(ROLES)}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["stretch"]):
            marked, features = [place.get(m, -1) for m in group["marked"].to_pylist()], group["features"].to_pylist()
            number, conversation = group["number"].to_pylist(), group["conv_id"].to_pylist()
            starts = [i for i in range(len(marked)) if i == 0 or conversation[i] != conversation[i - 1]]
            paths = [model.decode(marked[i:j], features[i:j], number[i] <= 0) for i, j in zip(starts, [*starts[1:], len(marked)])]
            role = pa.array([ROLES[i] for i in np.concatenate(paths)])
            rows = group.append_column("role", role).filter(pc.equal(group["own"], group["stretch"]))
            yield from rows.select(["conv_id", "turn", "role", "body"]).to_batches()

    types = {f.name: f.dataType.simpleString() for f in turns.schema}
    rendered = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "body", F.lit("\n<|end|>\n"))
    sorted_turns = stretches.repartition("stretch").sortWithinPartitions("stretch", "place")
    return sorted_turns.mapInArrow(decode, f"conv_id {types['conv_id']}, turn {types['turn']}, role string, body string").select(
        "conv_id", "turn", "role", rendered.alias("rendered")
    )
