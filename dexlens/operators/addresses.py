"""Reports per address of the chain, whoever is behind it: wallet, pool or token."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.functions.amounts import joined_amount, split_amount

#: An address that pays more others than this has its payments dealt to several tasks.
PART = 100_000
#: After so many steps the scores are added up, and it is seen whether more steps are needed.
CHECKED = 8


def address_activity(messages: DataFrame) -> DataFrame:
    """Per address: messages sent and received, native value out and in (raw units), counterparties, first and last activity.

    Messages are summed up per address and counterparty first, so counting the partners of a busy address needs no
    list of them.  Null and empty addresses get no row and don't count as partners.  Values beyond 38 digits are null.
    """
    sides = """inline(array(
        struct(src AS address, dst AS other, true AS out),
        struct(dst AS address, src AS other, false AS out)))"""
    whole, rest = split_amount("value")
    sums = {
        f"{part}_{way}": f"sum(if({test}, coalesce({sql}, 0), 0))"
        for way, test in (("out", "out"), ("in", "NOT out"))
        for part, sql in (("whole", whole), ("rest", rest))
    }
    partners = (
        messages.select("src", "dst", "value", "created_at")
        .selectExpr(sides, "value", "created_at")
        .where("address <> ''")
        .groupBy("address", F.expr("nullif(other, '')").alias("other"))
        .agg(
            F.count_if("out").alias("sent"),
            F.count_if(~F.col("out")).alias("received"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
            *[F.expr(sql).alias(name) for name, sql in sums.items()],
        )
    )
    return (
        partners.groupBy("address")
        .agg(
            F.sum("sent").alias("sent"),
            F.sum("received").alias("received"),
            *[F.sum(name).alias(name) for name in sums],
            F.count_if(F.col("other") != F.col("address")).alias("counterparties"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select(
            "address", "sent", "received",
            joined_amount("whole_out", "rest_out").alias("value_out"), joined_amount("whole_in", "rest_in").alias("value_in"),
            "counterparties", "first_seen", "last_seen",
        )
    )


def value_links(messages: DataFrame) -> DataFrame:
    """What each address (``src``) sent to each other one (``dst``), as a ``share`` of all that it sent.

    ``part`` numbers the shares of a busy sender's links, and ``dst_parts`` says how many parts the receiver's own
    links have: none if it sent nothing.  Messages without value, without both addresses, or to oneself don't count.
    """
    paid = messages.where("value > 0 AND src <> '' AND dst <> '' AND src <> dst")
    links = paid.groupBy("src", "dst").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("paid"))
    senders = links.groupBy("src").agg(F.sum("paid").alias("total"), F.ceil(F.count(F.lit(1)) / PART).alias("parts"))
    receivers = senders.select(F.col("src").alias("dst"), F.col("parts").alias("dst_parts"))
    return links.join(senders, "src").join(receivers, "dst", "left").select(
        "src", "dst", (F.col("paid").cast("double") / F.col("total").cast("double")).alias("share"), "parts",
        F.expr("pmod(xxhash64(dst), parts)").alias("part"), F.coalesce("dst_parts", F.lit(0)).cast("long").alias("dst_parts"),
    )


def address_influence(messages: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """Importance of each address in the flow of native value: PageRank with links weighted by the value sent.

    Every address starts a wave of 1.  In each step an address passes ``damping`` of what has just reached it on to
    those it paid, by their shares; its score is the sum of all that reached it.  What addresses that paid nobody
    would pass to everyone alike raises all scores by one factor, so it is left to the last step, in which scores are
    divided by their sum.

    Steps end when no address gets more than about ``tolerance`` in one.  No score can then grow by more than that
    share of itself, since each is at least 1.  Every step checkpoints what it passed on.
    """
    links = value_links(messages).checkpoint()
    ends = """inline(array(struct(src AS address, parts AS parts), struct(dst AS address, dst_parts AS parts)))"""
    wave = links.selectExpr(ends).distinct().withColumn("score", F.lit(1.0)).checkpoint()
    scores = wave.select("address", "score")
    steps = 0
    while steps % CHECKED or (wave.agg(F.max("score")).first()[0] or 0) > tolerance / (1 + tolerance):
        sent = wave.where("parts > 0").select(F.col("address").alias("src"), "score", F.expr("explode(sequence(0L, parts - 1))").alias("part"))
        passed = F.sum(F.col("score") * F.col("share") * damping).alias("score")
        wave = links.join(sent, ["src", "part"]).groupBy(F.col("dst").alias("address"), F.col("dst_parts").alias("parts")).agg(passed).checkpoint()
        scores = scores.unionByName(wave.select("address", "score"))
        steps += 1
        if steps % CHECKED == 0:
            scores = scores.groupBy("address").agg(F.sum("score").alias("score")).checkpoint()
    total = scores.agg(F.sum("score")).first()[0]
    return scores.groupBy("address").agg((F.sum("score") / F.lit(total)).alias("influence"))
