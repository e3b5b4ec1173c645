"""Fingerprint a table of records so that any copy can be checked record by record.

Each record's hash is a leaf of a tree in which every 16 neighbours are hashed together; each
group of records has a tree of its own, and the groups' roots form one more above them. The one
hash at the top stands for the whole table. A record comes with the hashes beside its way to
the top, so that its copy can be checked without the others.

A block of 256 aligned leaves keeps each level of its part of the tree as one string of
hexadecimal digits. Substrings of fixed width give a parent's children and what stands to the left
and right of a node. The blocks' roots are the leaves of the next round, up to a single root. No
row ever holds more than one block, and only the first round moves a row for each record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routewise.llm.common import staged

#: Nodes hashed together, hexadecimal digits of a hash, and leaves in a block of two levels.
CHILDREN, DIGITS = 16, 64
BLOCK = CHILDREN**2
RUN_DIGITS = CHILDREN * DIGITS

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_hash(*fields: Column) -> Column:
    """SHA-256 over each field's length in bytes, a colon and its value; a null is a dash."""

    def spelled(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(spelled, fields)), 256)


def _placed(nodes: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """``nodes`` with their place ``at`` within their ``group`` and its ``size``; and the greatest size.

    Rows are sorted by range, so a group of any size is spread over partitions. Each row is
    numbered within its partition, and only one number a group and partition is added up.
    """
    nodes = staged(nodes.withColumn("tie", F.monotonically_increasing_id()), "manifest-leaves")
    keys = ["group", *order, "node", "tie"]
    nodes = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id())
    nodes = staged(nodes.withColumn("part", F.shiftright("row", 33)), "manifest-order")
    parts = nodes.groupBy("group", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("group")
    before = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(
        F.col("group").alias("in_group"), F.col("part").alias("in_part"), (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size")
    )
    parts = staged(parts, "manifest-parts")
    placed = nodes.join(parts, F.col("group").eqNullSafe(F.col("in_group")) & (F.col("part") == F.col("in_part")))
    placed = placed.select("group", (F.col("row") + F.col("shift")).alias("at"), "size", "node", "item")
    return placed, parts.agg(F.max("size")).first()[0] or 0


def _parents(level: Column) -> Column:
    """The hashes of each run of 16 nodes in ``level``, as the string of the next level."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / RUN_DIGITS).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * RUN_DIGITS + 1, F.lit(RUN_DIGITS)), 256)), "")


def _beside(level: Column, i: Column) -> Column:
    """What stands left and right of node ``i`` among those that are hashed with it."""
    nth = i % CHILDREN
    return F.struct(
        F.substring(level, (i - nth) * DIGITS + 1, nth * DIGITS).alias("left"),
        F.substring(level, (i + 1) * DIGITS + 1, (CHILDREN - 1 - nth) * DIGITS).alias("right"),
    )


def _with_paths(nodes: DataFrame, most: int, above) -> DataFrame:
    """``item, path, top`` for each of ``nodes``; ``most`` is the size of the largest group.

    ``above`` gives ``group, path, top`` for the roots (``group, node``) of all groups.
    """
    rows = F.array_sort(F.collect_list(F.struct((F.col("at") % BLOCK).cast("int").alias("i"), "node", "item")))
    blocks = nodes.groupBy("group", "size", F.floor(F.col("at") / BLOCK).alias("block")).agg(rows.alias("rows"))
    blocks = blocks.withColumn("leaves", F.array_join("rows.node", ""))
    # A group with one node has reached its root; one with up to 16 needs a single level.
    blocks = blocks.withColumn("middle", F.when(F.col("size") > 1, _parents(F.col("leaves"))))
    root = F.when(F.col("size") > CHILDREN, F.sha2("middle", 256)).otherwise(F.coalesce("middle", "leaves"))
    blocks = staged(blocks.withColumn("root", root), "manifest-blocks")
    if most > BLOCK:
        roots = blocks.select(
            "group", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("root").alias("node"), F.struct("group", "block").alias("item")
        )
        paths = _with_paths(roots, -(-most // BLOCK), above).select(F.col("item.group").alias("of"), F.col("item.block").alias("of_block"), "path", "top")
        blocks = blocks.join(paths, F.col("group").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block")))
    else:
        paths = above(blocks.select("group", F.col("root").alias("node"))).withColumnRenamed("group", "of")
        blocks = blocks.join(paths, F.col("group").eqNullSafe(F.col("of")))

    def with_path(row: Column) -> Column:
        levels = F.concat(
            F.when(F.col("size") > 1, F.array(_beside(F.col("leaves"), row["i"]))).otherwise(F.array()),
            F.when(F.col("size") > CHILDREN, F.array(_beside(F.col("middle"), F.floor(row["i"] / CHILDREN).cast("int")))).otherwise(F.array()),
            F.col("path"),
        )
        return F.struct(row["item"].alias("item"), levels.alias("path"), F.col("top").alias("top"))

    return blocks.select(F.inline(F.transform("rows", with_path)))


def build_manifest(records: DataFrame, leaf: Column, group: str, key: str, *carried: Column) -> DataFrame:
    """``key, leaf, subroot, root, path`` and the ``carried`` columns for each row of ``records``.

    ``leaf`` is the row's hash. The rows of a ``group`` are ordered by ``key``, the groups' roots
    (``subroot``) by the group's value, a null first in both; rows with equal keys are ordered by
    their hashes. ``path`` lists from the leaf upwards what stands ``left`` and ``right`` of
    the nodes on the way to the ``root``.
    """
    item = F.struct(F.col(key).alias("key"), leaf.alias("leaf"), *carried)
    nodes = records.select(F.col(group).alias("group"), item.alias("item"))
    placed, most = _placed(nodes.select("group", "item", F.col("item.key").alias("key"), F.col("item.leaf").alias("node")), ["key"])

    def table_root(roots: DataFrame) -> DataFrame:
        nodes = roots.select(F.lit(0).alias("group"), F.col("group").alias("key"), "node", F.struct(F.col("group").alias("of"), F.col("node").alias("subroot")).alias("item"))
        placed, most = _placed(nodes, ["key"])

        def end(root: DataFrame) -> DataFrame:
            return root.select("group", F.array().cast("array<struct<left:string,right:string>>").alias("path"), F.struct(F.col("node").alias("root")).alias("top"))

        paths = _with_paths(placed, most, end)
        return paths.select(F.col("item.of").alias("group"), "path", F.struct("item.subroot", "top.root").alias("top"))

    rows = _with_paths(placed, most, table_root)
    more = rows.schema["item"].dataType.names[2:]
    return rows.select(F.col("item.key").alias(key), "item.leaf", "top.subroot", "top.root", "path", *(F.col(f"item.{c}").alias(c) for c in more))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a record's hash and its path."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def path_hash(path: Column) -> Column:
    """SHA-256 over all hashes of a path, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def check_copies(docs: DataFrame, copied_text: str) -> DataFrame:
    """Whether each document's copy, whose text is in the column ``copied_text``, fits the manifest of ``docs``.

    Needs the columns of documents; any of them can be null, and other columns are ignored.
    """
    fields = {name: F.col(name) for name in DOCUMENT_FIELDS}
    copy = record_hash(*(fields | {"text": F.col(copied_text)}).values())
    rows = build_manifest(docs, record_hash(*fields.values()), "source", "doc_id", copy.alias("copied_leaf"))
    rows = rows.withColumn("folded_root", folded(F.col("copied_leaf"), F.col("path")))
    return rows.select(
        "doc_id", "leaf", "subroot", "root", path_hash(F.col("path")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
