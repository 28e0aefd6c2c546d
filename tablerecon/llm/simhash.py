"""Near-duplicate texts by SimHash fingerprints, found around the words of a covering code.

Bit k of a fingerprint is 1 if bit k is set in more than half the hashes of the
text's word runs, repeats included. Texts link if their fingerprints differ in
at most three bits, and groups are the connected components of the links.

Two fingerprints with so few different bits differ in at most one bit of their
first or of their second half. The anchors of a half are the words of a code
for 32 bits: a Hamming code of length 31 and one free bit. Every half
lies within one bit of an anchor, its home, so two halves that differ in one bit
meet at the home of either if each also goes to all anchors within two bits.
There are 2^27 anchors for each half, so only few unlike fingerprints meet.

At an anchor, fingerprints are compared by search: what links with one that was
reached isn't looked at again, so a dense group takes few comparisons and gives
one link for each member. Anchors with many fingerprints are dealt to several
groups. What these leave apart is compared with all the others of its anchor.

Equal fingerprints are one throughout. Texts without words, null ones included,
have fingerprint zero and link like any other. Ids may be repeated or null; a
group's ``component_id`` is null if all its ids are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablerecon.llm.components import merged
from tablerecon.llm.stored import stored

#: Most bits in which linked fingerprints differ.
LINK_BITS = 3
SEED = 42
#: About how many fingerprints of one anchor are compared in one group.
GROUP = 4096

_HALF = 0xFFFFFFFF
_CHECKED = 0x7FFFFFFF
#: For each check bit of the Hamming code, the positions 1 to 31 (bits 0 to 30) that it covers.
_CHECKS = [sum(1 << (place - 1) for place in range(1, 32) if place >> k & 1) for k in range(5)]


def fingerprint(text: bytes, words: int) -> int:
    """The fingerprint of UTF-8 text: A to Z lower-cased, words parted by ASCII white space."""
    found = text.lower().split()
    if not found:
        return 0
    size = min(words, len(found))
    runs = zip(*(found[k:] for k in range(size)))
    hashes = np.fromiter((xxh64_intdigest(b" ".join(run), SEED) for run in runs), np.uint64)
    often = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[first : first + (1 << 16)].view(np.uint8)).reshape(-1, 64)
        often += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * often > len(hashes)).view(np.int64)[0])


def fingerprints(text: Column | str, words: int) -> Column:
    """The fingerprint of each text as a long; null counts as empty."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), words) for t in texts], pa.int64())

    return F.arrow_udf(run, "long")(F.coalesce(text, F.lit("")).cast("binary"))


def _flip(place: Column) -> Column:
    """The word with the bit at ``place`` (1 to 31) set; none for 0."""
    return F.when(place == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftleft", F.lit(1).cast("long"), place - 1))


def anchors(half: Column) -> tuple[Column, Column]:
    """The home of a 32-bit word, and all anchors within two bits of it."""
    parity = lambda mask: F.bit_count(half.bitwiseAND(F.lit(mask))) % 2
    wrong = sum((parity(mask) * (1 << k) for k, mask in enumerate(_CHECKS)), F.lit(0)).cast("int")  # the place to mend, 0 if none
    home = half.bitwiseXOR(_flip(wrong))
    # Flipping two places whose numbers combine to the wrong one leads to another code word.
    pairs = F.filter(F.sequence(F.lit(1), F.lit(31)), lambda a: (a < a.bitwiseXOR(wrong)) & (a != wrong))
    further = F.transform(pairs, lambda a: half.bitwiseXOR(_flip(a)).bitwiseXOR(_flip(a.bitwiseXOR(wrong))))
    free = home.bitwiseXOR(F.lit(_CHECKED + 1))
    return home, F.concat(F.array(home, free), further)


def _spanning_links(groups: pa.Array) -> pa.Array:
    """For each group of (home, fingerprint), links that connect what differs in few bits and has one at home."""
    out = []
    for group in groups:
        home = group.values.field("home").to_numpy(zero_copy_only=False)
        order = np.argsort(~home, kind="stable")
        home, points = home[order], group.values.field("fp").to_numpy()[order]
        left, links = np.arange(len(points)), []
        while len(left) and home[left[0]]:
            reached, left = [left[0]], left[1:]
            while reached and len(left):
                at = reached.pop()
                near = np.bitwise_count((points[left] ^ points[at]).view(np.uint64)) <= LINK_BITS
                if not home[at]:
                    near &= home[left]
                links += [(points[at], point) for point in points[left[near]]]
                reached += left[near].tolist()
                left = left[~near]
        out.append([{"a": a, "b": b} for a, b in links])
    return pa.array(out, pa.list_(pa.struct({"a": pa.int64(), "b": pa.int64()})))


def _links(members: DataFrame, *group: str) -> DataFrame:
    groups = members.groupBy(*group).agg(F.collect_set(F.struct("home", "fp")).alias("members")).where(F.size("members") > 1)
    return groups.select(F.inline(F.arrow_udf(_spanning_links, "array<struct<a: long, b: long>>")("members")))


def _groups(many: str, size: int) -> Column:
    return F.ceil(F.col(many) / size).cast("int")


def _slot(groups: str) -> Column:
    """The group that a fingerprint is dealt to."""
    return F.pmod(F.xxhash64("fp"), F.col(groups)).cast("int")


def _every(groups: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(groups) - 1))


def fingerprint_groups(fps: DataFrame, group: int = GROUP) -> DataFrame:
    """(fp, label) for each of the distinct fingerprints ``fps`` (fp) that links with another; groups share a label."""
    low, high = F.col("fp").bitwiseAND(F.lit(_HALF)), F.call_function("shiftrightunsigned", "fp", F.lit(32))
    home, near = anchors(F.col("word"))
    halves = fps.select("fp", F.posexplode(F.array(low, high)).alias("half", "word")).select("fp", "half", home.alias("home"), near.alias("near"))
    homes = halves.select("half", F.col("home").alias("anchor")).distinct()
    posted = halves.select("fp", "half", "home", F.explode("near").alias("anchor")).withColumn("home", F.col("home") == F.col("anchor"))
    met = posted.join(homes, ["half", "anchor"], "left_semi").select("fp", "home", (F.col("half") * (_HALF + 1) + F.col("anchor")).alias("anchor"))
    met = stored(met, "simhash-anchors")
    sizes = met.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    members = met.join(sizes, "anchor").withColumn("rows", _groups("n", group)).withColumn("row", _slot("rows"))

    links = stored(_links(members, "anchor", "row"), "simhash-links")
    linked = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    labels = merged(linked.select("id", F.col("id").alias("label")), links)

    # Anchors dealt to several groups: whatever isn't in the anchor's largest group so far meets all the others.
    split = members.where("rows > 1").join(labels.withColumnRenamed("id", "fp"), "fp", "left").withColumn("label", F.coalesce("label", "fp"))
    split = stored(split, "simhash-split")
    shares = split.groupBy("anchor", "label").agg(F.count("*").alias("share"))
    largest = shares.groupBy("anchor").agg(F.max_by("label", "share").alias("main"), (F.sum("share") - F.max("share")).alias("rest")).where("rest > 0")
    apart = split.join(largest, "anchor").withColumn("columns", _groups("rest", group))
    across = apart.withColumn("column", _every("columns"))
    down = apart.where("label <> main").withColumn("column", _slot("columns")).withColumn("row", _every("rows"))
    late = stored(_links(across.unionByName(down), "anchor", "row", "column"), "simhash-late-links")
    if late.isEmpty():
        return labels.withColumnRenamed("id", "fp")
    linked = labels.join(late.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "full").select("id", F.coalesce("label", "id").alias("label"))
    for name in ("a", "b"):
        late = late.join(linked.withColumnRenamed("id", name), name).withColumn(name, F.col("label")).drop("label")
    return merged(linked, late).withColumnRenamed("id", "fp")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5) -> DataFrame:
    """For every row: ``id_col``, fingerprint (16 hexadecimal digits) and component_id (smallest id of its group)."""
    rows = stored(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), words).alias("fp")), "simhash-fingerprints")
    classes = rows.groupBy("fp").agg(F.min("id").alias("first"))
    labelled = classes.join(fingerprint_groups(classes.select("fp")), "fp", "left").withColumn("label", F.coalesce("label", "fp"))
    lowest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    components = labelled.join(lowest, "label").select("fp", "component_id")
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return rows.join(components, "fp").select(F.col("id").alias(id_col), digits.alias("fingerprint"), "component_id")
