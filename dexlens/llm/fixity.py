"""Fixity audit of archive replicas with Merkle trees.

A replica's records are hashed, and ordered offset ranges of an archive file are hashed from the records
that begin in them.  Each level joins ``FANOUT`` neighbouring ranges, up to one root per archive.  Two
replicas agree if their roots do; where they don't, only the children of differing nodes are compared, so
an audit reads little more than the damaged paths.  Everything runs as joins and aggregates on small rows:
a record's bytes are read once, where it lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.llm.storage import stored

#: Offsets below 2**50 reach one root after the leaf ranges and this many levels.
RANGE_BITS, FANOUT_BITS = 18, 4
LEVELS = (50 - RANGE_BITS) // FANOUT_BITS


def _digest(order: str) -> F.Column:
    """A hash of the rows' ``order`` values and hashes, in that order."""
    parts = f"array_sort(collect_list(struct({order} AS o, hash AS h)))"
    return F.expr(f"sha2(array_join(transform({parts}, x -> concat_ws(':', x.o, x.h)), ','), 256)").alias("hash")


def hash_records(records: DataFrame, archive: str = "archive", offset: str = "offset", payload: str = "payload") -> DataFrame:
    """One row per record: ``archive``, ``offset`` and ``hash`` (SHA-256 of its bytes; null: empty).

    Records that share an archive and offset, as after a faulty copy, are hashed together.
    """
    one = records.select(
        F.col(archive).cast("string").alias("archive"), F.col(offset).cast("long").alias("offset"),
        F.sha2(F.coalesce(F.col(payload).cast("binary"), F.lit(b"")), 256).alias("hash"),
    )
    return one.groupBy("archive", "offset").agg(F.array_join(F.sort_array(F.collect_list("hash")), "+").alias("hash"))


def build_tree(hashes: DataFrame) -> list[DataFrame]:
    """The levels of every archive's tree, leaf ranges first: ``archive``, ``node`` and ``hash``.

    A range holds as many records as begin within its ``2 ** RANGE_BITS`` bytes, so no group grows with
    the archive.  A null offset counts as -1.
    """
    at = F.coalesce("offset", F.lit(-1))
    level = hashes.select("archive", at.alias("offset"), "hash").groupBy("archive", F.shiftright("offset", RANGE_BITS).alias("node")).agg(_digest("offset"))
    levels = [stored(level, "merkle")]
    for _ in range(LEVELS):
        level = levels[-1].groupBy("archive", F.shiftright("node", FANOUT_BITS).alias("parent")).agg(_digest("node"))
        levels.append(stored(level.withColumnRenamed("parent", "node"), "merkle"))
    return levels


def _differing(ours: DataFrame, theirs: DataFrame, key: str) -> DataFrame:
    """Archives and keys whose hashes differ or that one side lacks."""
    same = F.col("a.archive").eqNullSafe(F.col("b.archive")) & F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}"))
    both = ours.alias("a").join(theirs.alias("b"), same, "full")
    return both.where("NOT (a.hash <=> b.hash)").selectExpr(
        "coalesce(a.archive, b.archive) AS archive", f"coalesce(a.{key}, b.{key}) AS {key}", "a.hash AS hash", "b.hash AS replica_hash"
    )


def _below(rows: DataFrame, suspects: DataFrame, key: str, bits: int) -> DataFrame:
    """The rows whose parent node is among the suspects."""
    parents = suspects.select(F.col("archive").alias("_archive"), F.col("node").alias("_node"))
    parent = F.shiftright(F.coalesce(F.col(key), F.lit(-1)), bits)
    return rows.join(parents, F.col("archive").eqNullSafe(F.col("_archive")) & (parent == F.col("_node")), "left_semi")


def audit_replicas(original: DataFrame, replica: DataFrame, archive: str = "archive", offset: str = "offset", payload: str = "payload") -> DataFrame:
    """Every record that differs between two replicas: ``archive``, ``offset``, ``finding`` (``changed``,
    ``missing`` in the replica or ``extra`` in it), ``hash`` and ``replica_hash``.

    Equal replicas give no rows.
    """
    hashes = [stored(hash_records(side, archive, offset, payload), "records") for side in (original, replica)]
    ours, theirs = map(build_tree, hashes)
    suspects = stored(_differing(ours[-1], theirs[-1], "node"), "suspects")
    for a, b in zip(reversed(ours[:-1]), reversed(theirs[:-1])):
        suspects = stored(_differing(*(_below(x, suspects, "node", FANOUT_BITS) for x in (a, b)), "node"), "suspects")
    found = _differing(*(_below(x, suspects, "offset", RANGE_BITS) for x in hashes), "offset")
    finding = F.when(F.col("replica_hash").isNull(), "missing").when(F.col("hash").isNull(), "extra").otherwise("changed")
    return found.select("archive", "offset", finding.alias("finding"), "hash", "replica_hash")
