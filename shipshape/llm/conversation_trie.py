"""The prefix tree of conversations: which of them begin alike, and what a prompt cache would save.

A burst trie. Conversations start out in containers, one for each first turn; a container
with too many different conversations bursts into one for each next turn, and so on. What is
left of a container is sorted, so that one sweep with a stack finds its nodes. The few nodes above the
containers are put together from the containers' totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.llm.staging import sent_if_small, staged

# Different conversations that one container holds at most, unless they can't be told apart.
MOST_HELD = 50_000
NO_IDS = hashlib.sha256(b"").hexdigest()
END = ""  # stands after the last turn of every conversation, so none is the beginning of another
NODE = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def turn_lists(turns: DataFrame) -> DataFrame:
    """(conv_id, ids, sizes): the turns of every conversation in order, as hashes and lengths in code points.

    Texts stay behind here; a turn takes about 40 bytes from now on.
    """
    text = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    # Turns with one number are rare; their texts decide the order before they become hashes.
    tied = (turns.where("conv_id IS NOT NULL").select("conv_id", "turn", F.struct(*(t.alias(n) for t, n in zip(text, ("role", "text")))).alias("said"))
            .groupBy("conv_id", "turn", "said").agg(F.count("*").alias("times")))
    listed = tied.groupBy("conv_id", "turn").agg(F.array_sort(F.collect_list(F.struct("said", "times"))).alias("said"))
    hashed = F.transform("said", lambda s: F.struct(
        F.md5(F.concat(F.length(s["said"]["role"]), F.lit(":"), s["said"]["role"], s["said"]["text"])).alias("id"),
        F.length(s["said"]["text"]).cast("long").alias("size"), s["times"].alias("times")))
    ordered = (listed.select("conv_id", F.struct("turn", hashed.alias("said")).alias("place"))
               .groupBy("conv_id").agg(F.sort_array(F.collect_list("place")).alias("places")))
    said = F.flatten(F.transform(F.flatten("places.said"), lambda s: F.array_repeat(s, s["times"].cast("int"))))
    return ordered.select("conv_id", said.alias("said")).select("conv_id", F.col("said.id").alias("ids"), F.col("said.size").alias("sizes"))


def id_digests(conversations: DataFrame) -> DataFrame:
    """(n_convs, first_id, ends_sha256) of every set of equal conversations.

    Ids are sorted and written down in many tasks, also those of one much-repeated conversation. Only the hashing
    of the finished pieces is one task for each set, as SHA-256 has to be; it holds one piece at a time.
    """
    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, same = frame["conv_id"].to_numpy(), frame["same"].to_numpy()
            starts = np.flatnonzero(np.append(True, same[1:] != same[:-1])) if len(frame) else np.array([], int)
            runs = [ids[a:b].tolist() for a, b in zip(starts, np.append(starts[1:], len(ids)))]
            yield pd.DataFrame({"same": same[starts], "first_id": [r[0] for r in runs], "n": [len(r) for r in runs],
                                "listed": [",".join(map(str, r)) for r in runs]})

    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_set, rows = None, []
        for frame in frames:
            for same, first, n, listed in frame[["same", "first_id", "n", "listed"]].itertuples(index=False):
                if open_set is None or open_set[0] != same:
                    rows += [open_set] if open_set else []
                    open_set = [same, first, 0, hashlib.sha256()]
                else:
                    open_set[3].update(b",")
                open_set[2] += n
                open_set[3].update(listed.encode())
            yield told(rows)
            rows = []
        yield told([open_set] if open_set else [])

    def told(rows: list) -> pd.DataFrame:
        return pd.DataFrame([(first, n, digest.hexdigest()) for _, first, n, digest in rows], columns=["first_id", "n_convs", "ends_sha256"])

    listed = (conversations.select("same", "conv_id").repartitionByRange("same", "conv_id").sortWithinPartitions("same", "conv_id")
              .mapInPandas(pieces, "same string, first_id long, n long, listed string"))
    return (listed.repartition("same").sortWithinPartitions("same", "first_id")
            .mapInPandas(digests, "first_id long, n_convs long, ends_sha256 string"))


def head(ids: str | Column, depth: str | Column) -> Column:
    return F.slice(ids, F.lit(1), depth if isinstance(depth, Column) else F.col(depth))


def burst(distinct: DataFrame, most_held: int) -> DataFrame:
    """``distinct`` with ``cut``: the length of the beginning that its container stands for."""
    held = distinct.withColumn("cut", F.lit(1))
    while True:
        full = staged(held.groupBy(head("ids", "cut").alias("full")).agg(F.count("*").alias("n")).where(F.col("n") > most_held).select("full"))
        if full.isEmpty():
            return held
        grown = held.join(sent_if_small(full), head("ids", "cut") == F.col("full"), "left")
        held = staged(grown.withColumn("cut", F.col("cut") + F.col("full").isNotNull().cast("int")).drop("full"))


def sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of containers whose conversations come in order.

    A node leaves the stack when a conversation turns off above it. Its children wait for that, since only then their
    parent's smallest member is known. A container's top node is returned with its ``path``.
    """
    fields = [f.split()[0] for f in NODE.split(", ")] + ["path", "sizes"]
    rows: list[tuple] = []
    stack: list[dict] = []
    before: list[str] = []
    cut, lengths = 0, []

    def close(depth: int) -> None:
        """Take all nodes deeper than ``depth`` off the stack."""
        while stack and stack[-1]["depth"] > depth:
            node = stack.pop()
            node["saved"] += (node["n"] - 1) * node["size"]
            node["leaves"] = node["leaves"] or 1
            rows.extend((c["conv"], c["depth"], node["conv"], c["n"], c["n_children"], c["leaves"], c["saved"], c["ends"], None, None)
                        for c in node.pop("children"))
            if stack:
                parent = stack[-1]
                parent["conv"] = min(parent["conv"], node["conv"])
                for key in ("n", "leaves", "saved"):
                    parent[key] += node[key]
                parent["n_children"] += 1
                parent["children"].append(node)
            else:
                rows.append((node["conv"], node["depth"], None, node["n"], node["n_children"], node["leaves"], node["saved"], node["ends"],
                             before[:cut], lengths[:cut]))

    for frame in frames:
        for row in frame.itertuples(index=False):
            ids, sizes = row.ids.tolist(), row.sizes.tolist()
            shared = next((i for i, (a, b) in enumerate(zip(before, ids)) if a != b), 0)
            close(shared if shared >= cut else 0)
            before, lengths, cut = ids, sizes, row.cut
            last = len(sizes)
            if cut > last:  # the whole conversation lies above the containers
                rows.append((row.first_id, cut, None, row.n_convs, 0, 0, 0, row.ends_sha256, ids, sizes))
                continue
            for depth in range(stack[-1]["depth"] + 1 if stack else cut, last + 1):
                stack.append({"depth": depth, "conv": row.first_id, "n": 0, "n_children": 0, "leaves": 0, "saved": 0, "size": sizes[depth - 1],
                              "ends": NO_IDS, "children": []})
            top = stack[-1]
            top["n"], top["conv"], top["ends"] = top["n"] + row.n_convs, min(top["conv"], row.first_id), row.ends_sha256
        yield pd.DataFrame(rows, columns=fields)
        rows.clear()
    close(0)
    yield pd.DataFrame(rows, columns=fields)


def upper_nodes(tops: DataFrame) -> DataFrame:
    """(path, NODE): the nodes above all containers, from the containers' totals."""
    depth = F.size("path")
    below = tops.withColumn("up", F.explode(F.sequence(F.lit(0), F.size("path") - 1)))
    following = F.element_at("path", F.col("up") + 1)
    nodes = staged(below.groupBy(head("path", "up").alias("path")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.count_distinct(F.when(following != END, following)).alias("n_children"),
        F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved_tokens").alias("below"),
        F.max(F.when(F.col("up") > 0, F.get("sizes", F.col("up") - 1)).otherwise(0)).alias("size"),
        F.coalesce(F.max(F.when(following == END, F.col("ends_sha256"))), F.lit(NO_IDS)).alias("ends_sha256")))
    own = (nodes.select("path", F.explode(F.sequence(F.lit(0), depth)).alias("up"), ((F.col("n_convs") - 1) * F.col("size")).alias("own"))
           .groupBy(head("path", "up").alias("path")).agg(F.sum("own").alias("own")))
    parents = nodes.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(own, "path").join(parents, (depth > 0) & (head("path", F.greatest(depth - 1, F.lit(0))) == F.col("parent")), "left")
            .select("path", "conv_id", depth.alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("below") + F.col("own")).alias("saved_tokens"), "ends_sha256"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, most_held: int = MOST_HELD) -> DataFrame:
    """One row for every different beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A node stands for the first ``depth`` turns of its ``n_convs`` conversations, from the root (depth 0) on; turns are equal if
    role and text are. Returned are conv_id, the smallest id among them; depth; parent_conv_id, that of the node above (null for the root);
    n_convs; n_children; n_leaves, the childless nodes from here down; saved_tokens, the code points that need no second reading if every
    turn from here down is read once for all conversations that share it; and ends_sha256, the hash of the ids that end here, ascending
    and joined by commas.

    Turns go by number, null first, then by role and text; null roles and texts are empty, and repeated rows are repeated turns.
    Rows without a conv_id are left out. ``conversations`` may name further ids (conv_id) that have no turns; they end at the
    root. Without any conversation there is no node. The list of one conversation's turns has to fit into a task, at about 40 bytes a turn.
    """
    lists = turn_lists(turns)
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(lists.select("conv_id"), "conv_id", "left_anti")
        lists = lists.unionByName(silent.select("conv_id", F.array().cast("array<string>").alias("ids"), F.array().cast("array<bigint>").alias("sizes")))
    lists = staged(lists.withColumn("same", F.md5(F.array_join("ids", ""))))
    distinct = staged(id_digests(lists).join(lists.select(F.col("conv_id").alias("first_id"), F.concat("ids", F.array(F.lit(END))).alias("ids"), "sizes"), "first_id"))
    swept = staged(burst(distinct, most_held).withColumn("container", head("ids", "cut")).repartition("container").sortWithinPartitions("ids").drop("container")
                   .mapInPandas(sweep, f"{NODE}, path array<string>, sizes array<long>"))
    tops = swept.where("path IS NOT NULL")
    upper = staged(upper_nodes(tops))
    above = upper.select(F.col("path").alias("above"), F.col("conv_id").alias("above_id"))
    placed = (tops.where(F.element_at("path", -1) != END).join(sent_if_small(above), head("path", F.size("path") - 1) == F.col("above"))
              .withColumn("parent_conv_id", F.col("above_id")))
    names = [f.split()[0] for f in NODE.split(", ")]
    return swept.where("path IS NULL").select(names).union(placed.select(names)).union(upper.select(names))
