"""A prefix trie of conversations, with totals of every subtree.

Conversations that begin alike share nodes: a node is a distinct sequence of first turns. It
is named by its depth and the smallest conversation that passes through it, so any of a
node's ancestors is found by its depth alone.

Subtree totals come from centroid decomposition. Each round cuts every component at a heavy
node, adds what lies below the cut to all nodes between it and the component's top, and goes
on with the parts. Every part is at most about half as heavy, so the rounds follow the
logarithm of the conversations, not the depth of the trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.common import stored
from cinelake.operators.skew import attach_key_summary

NODE = ["conv", "depth"]
# Member ids that are joined into one piece of text before they are hashed.
ID_BLOCK = 512


def ordered_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv``, ``place`` (from 1), a digest of role and text as ``content``, and the text's ``bytes``.

    Turns are ordered by number, null first, then role, then text. Null roles and texts are
    empty; rows without a conversation are left out.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    found = turns.where(F.col(conv_col).isNotNull()).select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    place = F.row_number().over(Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    content = F.unhex(F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text")), 256))
    return found.select("conv", place.alias("place"), content.alias("content"), F.octet_length("text").cast("long").alias("bytes"))


def conversation_paths(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation: ``conv``, ``depth`` from 0, ``prefix`` (a digest of
    all turns so far), ``before`` (the prefix one turn shorter) and the last turn's ``bytes``.

    ``turns`` has ``conv``, ``place``, ``content`` and ``bytes``; a place of 0 stands for a
    conversation as such, with or without turns. A conversation's turns pass through one task
    as a stream, of which only the last digest is kept.
    """
    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, depth, prefix = None, 0, b""
        for batch in batches:
            depths, prefixes, before = [], [], []
            for conv, place, content in zip(*(batch.column(c).to_pylist() for c in range(3))):
                if place == 0:
                    now, depth, previous, prefix = conv, 0, None, hashlib.sha256().digest()
                else:
                    depth, previous, prefix = depth + 1, prefix, hashlib.sha256(prefix + content).digest()
                depths.append(depth)
                prefixes.append(prefix)
                before.append(previous)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(depths, pa.int64()), pa.array(prefixes, pa.binary()), pa.array(before, pa.binary()),
                                              batch.column(3)], ["conv", "depth", "prefix", "before", "bytes"])

    return (turns.select("conv", "place", "content", "bytes").repartition("conv").sortWithinPartitions("conv", "place")
            .mapInArrow(chain, "conv long, depth long, prefix binary, before binary, bytes long"))


def ids_digest(members: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of its ``member`` ids in ascending order, joined by commas, as ``ends_sha256``.

    Ids are first joined in blocks of neighbouring numbers, in parallel; a node's blocks are
    then hashed as a stream.
    """
    pieces = (members.groupBy(*NODE, F.floor(F.col("member") / ID_BLOCK).alias("block"))
              .agg(F.array_join(F.transform(F.sort_array(F.collect_set("member")), lambda m: m.cast("string")), ",").alias("ids")))

    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done: list[tuple[int, int, str]] = []
            for conv, depth, ids in zip(*(batch.column(c).to_pylist() for c in range(3))):
                if (conv, depth) == now:
                    state.update(b"," + ids.encode())
                    continue
                if now:
                    done.append((*now, state.hexdigest()))
                now, state = (conv, depth), hashlib.sha256(ids.encode())
            yield _digests(done)
        if now:
            yield _digests([(*now, state.hexdigest())])

    return (pieces.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids")
            .mapInArrow(hash_blocks, "conv long, depth long, ends_sha256 string"))


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["conv", "depth", "ends_sha256"])


def subtree_totals(nodes: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """Sums of ``values`` over every node's subtree, the node itself included.

    ``nodes`` has ``conv``, ``depth``, ``weight`` (the conversations that pass through) and the
    value columns. ``paths`` names the node and its ``parent`` at each ``depth`` of each ``conv``.

    A component is cut at the deepest of the nodes whose weight has its highest power of two.
    These lie on one path from the top, so the parts below have a smaller power, and the part
    above weighs less than half. What is left of paths on which no conversation ends has no
    weight; it is cut at the depth that the highest power of two divides.
    """
    power = F.when(F.col("weight") > 0, F.floor(F.log2(F.col("weight") + 0.5))).otherwise(-1)
    level = F.when(F.col("weight") > 0, F.col("depth")).otherwise(F.expr("depth & -depth"))
    steps = paths.select(F.col("conv"), F.col("depth"), "node")
    below = paths.select("conv", F.col("depth").alias("next_depth"), F.col("node").alias("next_top"), "parent")
    part = nodes.select(*NODE, "weight", *values, F.lit(0).cast("long").alias("top"), F.lit(0).cast("long").alias("top_depth"))
    sums = []
    while True:
        cuts = (part.groupBy("top", "top_depth")
                .agg(F.count("*").alias("nodes"), F.max(F.struct(power.alias("power"), level.alias("level"), *NODE, "weight")).alias("cut"))
                .select("top", "top_depth", "nodes", *[F.col(f"cut.{c}").alias(f"cut_{c}") for c in (*NODE, "weight")]))
        split = (attach_key_summary(part, cuts, ["top", "top_depth"], "nodes", spread_cols=NODE)
                 .withColumn("next_depth", F.when(F.col("depth") > F.col("cut_depth"), F.col("cut_depth") + 1))
                 .join(below, ["conv", "next_depth"], "left")
                 .withColumn("is_cut", (F.col("depth") == F.col("cut_depth")) & (F.col("conv") == F.col("cut_conv")))
                 .withColumn("is_below", F.coalesce(F.col("parent") == F.col("cut_conv"), F.lit(False))))
        split = stored(split, "trie_parts")
        # What hangs from the cut counts for the cut and for all nodes up to the top.
        total = (split.where("is_cut OR is_below").groupBy("top", "top_depth", "cut_conv", "cut_depth", "cut_weight")
                 .agg(*[F.sum(v).alias(v) for v in values]))
        upward = (total.select(F.col("cut_conv").alias("conv"), F.explode(F.sequence("top_depth", "cut_depth")).alias("depth"), "cut_weight", *values)
                  .join(steps, NODE).select(F.col("node").alias("conv"), "depth", "cut_weight", *values))
        sums.append(stored(upward, "trie_sums"))
        rest = split.where("NOT is_cut")
        if rest.isEmpty():
            break
        lighter = sums[-1].select(*NODE, F.col("cut_weight").alias("gone"))
        part = (rest.drop("cut_weight").join(lighter, NODE, "left")
                .select(*NODE, (F.col("weight") - F.coalesce("gone", F.lit(0))).alias("weight"), *values,
                        F.when(F.col("is_below"), F.col("next_top")).otherwise(F.col("top")).alias("top"),
                        F.when(F.col("is_below"), F.col("next_depth")).otherwise(F.col("top_depth")).alias("top_depth")))
    found = sums[0]
    for more in sums[1:]:
        found = found.unionByName(more)
    return found.groupBy(*NODE).agg(*[F.sum(v).alias(v) for v in values])


def graft_starts(turns: DataFrame, start_turns: Column, group: int) -> DataFrame:
    """Conversations that begin with turns of their group's first one, as forks do.

    ``turns`` is from ``ordered_turns``. Conversation c begins with the first turns of
    conversation c - c % ``group``, as many as ``start_turns`` (an expression of ``conv``)
    says and that one has, and goes on with its own turns after as many. Conversations that
    lose all their turns stay, with place 0 alone.
    """
    own = turns.where(F.col("place") > start_turns).withColumn("place", F.col("place") * 2 + 1)
    every = turns.select("conv").distinct()
    starts = (turns.where(F.col("conv") % group == 0)
              .withColumn("conv", F.explode(F.sequence(F.col("conv"), F.col("conv") + group - 1)))
              .where(F.col("place") <= start_turns).withColumn("place", F.col("place") * 2)
              .join(every, "conv", "left_semi"))
    nothing = every.select("conv", F.lit(0).alias("place"), F.lit(None).cast("binary").alias("content"), F.lit(0).cast("long").alias("bytes"))
    return starts.unionByName(own).unionByName(nothing)


def prefix_trie(turns: DataFrame) -> DataFrame:
    """The trie of all conversations, a row per node.

    ``turns`` is from ``graft_starts``. Columns: ``conv_id`` (the smallest member; with
    ``depth``, the node's name), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    and ``saved_tokens`` of the subtree (bytes that sharing saves), and ``ends_sha256`` over the
    ids of the conversations that end here. No conversations give no nodes.
    """
    found = stored(conversation_paths(turns), "conversation_paths")
    shared = found.groupBy("prefix").agg(F.min("conv").alias("node"), F.count("*").alias("n_convs"))
    along = Window.partitionBy("conv").orderBy("depth")
    paths = stored(attach_key_summary(found, shared, ["prefix"], "n_convs", spread_cols=["conv"])
                   .select(*NODE, "node", "n_convs", "bytes", F.lag("node").over(along).alias("parent"), F.lead("node").over(along).isNull().alias("ends")), "trie_paths")
    nodes = paths.where("conv = node")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("conv"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, NODE, "left").select(
        *NODE, "parent", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")), "trie_nodes")
    totals = subtree_totals(nodes.withColumnRenamed("n_convs", "weight"), paths, ["n_leaves", "saved_tokens"])
    ends = ids_digest(paths.where("ends").select(F.col("node").alias("conv"), "depth", F.col("conv").alias("member")))
    return (nodes.drop("n_leaves", "saved_tokens").join(totals, NODE).join(ends, NODE, "left")
            .select(F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
