"""Near-duplicate documents: a Hamming join of b-bit MinHash signatures, confirmed on whole shingle sets.

1. Each text becomes its set of word shingles and a signature of ``SLOTS`` values of 16
   bits, each of which two texts share with a probability close to their similarity.
   Texts with equal sets form one class from here on, however many copies there are.
2. Signatures are cut into ``CHUNKS`` chunks. Two signatures that differ in at most
   ``CHUNKS * (CHUNK_ERRORS + 1) - 1`` slots have a chunk with at most ``CHUNK_ERRORS`` differing
   ones, so each chunk is indexed once for each choice of slots left out, and such a pair
   always meets. Pairs at the similarity threshold that are further apart still meet but
   for one in about 100,000.
3. Classes that meet, directly or through others, form a family. Families are compared in
   blocks of bounded size, large ones block against block. Every pair that meets is compared on
   its whole shingle sets, unless counts of the shingles already rule a link out.
   Each block returns only the links that connect its members.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchrecon.llm.columns import unused_name
from catchrecon.llm.rows import MOST_SENT, join_groups, row_key, without_rows
from catchrecon.llm.staging import stage
from catchrecon.llm.wordhash import NOT_SPACE, hash_runs, hash_words, mix, random_numbers, text_buffer
from catchrecon.operators.components import connected_components

SHINGLE_WORDS = 5
CHUNKS, CHUNK_SLOTS, CHUNK_ERRORS = 9, 7, 1
SLOTS = CHUNKS * CHUNK_SLOTS
#: Members of a family that differ in at most this many slots are compared even where no chunk of theirs meets.
CLOSE = 25
#: Parts of the hash range in which shingles are counted, for an upper bound of what two sets share.
RANGES = 1024
#: Classes, and shingles of all their sets, in one block of a family.
BLOCK_CLASSES, BLOCK_SHINGLES = 1000, 2_000_000
#: Texts whose shingles a task holds at once while it makes signatures.
TEXTS = 500

_ORDERS = random_numbers(11, 0, SLOTS) | np.uint64(1)
_SLOT_WEIGHTS = random_numbers(12, 0, CHUNK_SLOTS) | np.uint64(1)
_KEY_SEEDS = random_numbers(13, 0, SLOTS).reshape(CHUNKS, CHUNK_SLOTS)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text: runs of five words, or all words of a shorter text."""
    words = hash_words(*text_buffer(texts), NOT_SPACE)
    sets = []
    for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        length = min(SHINGLE_WORDS, end - start)
        sets.append(np.unique(hash_runs(words.hashes[start:end], length)) if length else np.empty(0, np.uint64))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The lowest shingle in each of ``SLOTS`` random orders, cut to 16 bits."""
    lowest = np.full(SLOTS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 512):
        np.minimum(lowest, (shingles[at : at + 512, None] * _ORDERS).min(axis=0), out=lowest)
    return mix(lowest).astype(np.uint16)


def _profile(texts: pa.Array) -> pa.Array:
    sizes, keys, signatures = [], [np.empty(0, np.int64)], []
    for at in range(0, len(texts), TEXTS):
        sets = shingle_sets(texts.slice(at, TEXTS))
        sizes += [len(s) for s in sets]
        keys.append(_set_keys(sets))
        signatures += [signature(s).tobytes() if len(s) else None for s in sets]
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(np.concatenate(keys)), pa.array(signatures, pa.binary())],
        ["n_shingles", "set_key", "signature"],
    )


def _set_keys(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)


def _chunk_keys(signatures: pa.Array) -> pa.Array:
    """For each chunk and each slot left out of it, one hash of the other slots."""
    slots = _signature_rows(signatures).reshape(-1, CHUNKS, CHUNK_SLOTS).astype(np.uint64)
    terms = mix(slots + np.uint64(1)) * _SLOT_WEIGHTS
    keys = mix(terms.sum(axis=2, keepdims=True) - terms + _KEY_SEEDS).reshape(-1).view(np.int64)
    return pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, SLOTS, dtype=np.int32), pa.array(keys))


def _signature_rows(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(-1, SLOTS)


def _meet(signatures: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether each signature shares a chunk with ``other``, but for ``CHUNK_ERRORS`` slots, or is close to it as a whole."""
    apart = (signatures != other).reshape(len(signatures), CHUNKS, CHUNK_SLOTS).sum(axis=2, dtype=np.uint8)
    return (apart.min(axis=1) <= CHUNK_ERRORS) | (apart.sum(axis=1) <= CLOSE)


def _links_within(sets: list[np.ndarray], signatures: np.ndarray, side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between near sets that suffice to connect all members that any links connect.

    Where ``side`` has two values, only members of different sides are compared.
    """
    root = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    counts = np.stack([np.bincount((s // np.uint64(2**64 // RANGES)).astype(np.int64), minlength=RANGES) for s in sets]).astype(np.uint32)
    split = side.min() != side.max()
    links = []
    for i in range(len(sets) - 1):
        small, large = np.minimum(sizes[i + 1 :], sizes[i]), np.maximum(sizes[i + 1 :], sizes[i])
        near = (100 * small >= percent * large) & (root[i + 1 :] != root[i])
        if split:
            near &= side[i + 1 :] != side[i]
        others = np.flatnonzero(near) + i + 1
        others = others[_meet(signatures[others], signatures[i])]
        most = np.minimum(counts[others], counts[i]).sum(axis=1, dtype=np.int64)
        possible = 100 * most >= percent * (sizes[others] + sizes[i] - most)
        for j in others[possible][np.argsort(-most[possible], kind="stable")]:
            if root[i] == root[j]:
                continue
            a, b = sets[i], sets[j]
            shared = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())
            if 100 * shared >= percent * (len(a) + len(b) - shared):
                root[root == root[j]] = root[i]
                links.append((i, j))
    return links


def _confirm(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, family = table["node"].to_numpy(), table["family"].to_numpy()
        sets = shingle_sets(table["text"].combine_chunks())
        # A doc_id may be given to other texts or rows too; the text that stands for its class counts once.
        rows = np.flatnonzero(_set_keys(sets) == node)
        rows = rows[np.unique(node[rows], return_index=True)[1]]
        rows = rows[np.argsort(family[rows], kind="stable")]
        signatures, side = _signature_rows(table["signature"].combine_chunks()), table["side"].to_numpy()
        found = []
        for members in np.split(rows, np.flatnonzero(np.diff(family[rows])) + 1):
            if len(members) > 1:
                links = _links_within([sets[m] for m in members], signatures[members], side[members], percent)
                found += [(node[members[i]], node[members[j]]) for i, j in links]
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _meetings(classes: DataFrame) -> DataFrame:
    """Each class that shares a key of the index with others, as b, with the lowest class of that key, as a."""
    keyed = classes.select("set_key", F.explode(F.arrow_udf(_chunk_keys, "array<long>")("signature")).alias("key"))
    shared = keyed.groupBy("key").agg(F.min("set_key").alias("a"), F.count("*").alias("n")).where("n > 1")
    # Spark expects as many keys as classes and would send them all to every task; each class has SLOTS of them.
    return keyed.hint("merge").join(shared, "key").select("a", F.col("set_key").alias("b"))


def _families(classes: DataFrame) -> DataFrame:
    """Classes whose signatures meet in the index, directly or through others: node and family."""
    return connected_components(_meetings(classes), stage).withColumnRenamed("component", "family")


def _links(docs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Links confirmed on the whole sets, enough of them to connect what any links connect."""
    members = stage(_families(classes).join(classes.withColumnRenamed("set_key", "node"), "node"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_CLASSES, F.sum("n_shingles") / BLOCK_SHINGLES))
    sizes = members.groupBy("family").agg(blocks.cast("int").alias("blocks"))
    total = members.agg(blocks.alias("blocks")).first()["blocks"]
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    alone = F.col("blocks") == 1
    # Few documents are in families; as long as their number allows, only their texts are moved.
    wanted = members.select("doc_id").distinct()
    if members.count() <= MOST_SENT:
        wanted = F.broadcast(wanted)
    return (
        docs.select("doc_id", "text")
        .join(wanted, "doc_id", "left_semi")
        .join(members.join(sizes, "family"), "doc_id")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("side", (F.col("block") > F.col("other")).cast("int"))
        # Small families share tasks; of a large one, each pair of blocks is a task.
        .withColumn("of", F.when(alone, F.pmod(F.xxhash64("family"), F.lit(max(1, int(total or 1))))).otherwise(F.col("family")))
        .withColumn("low", F.when(alone, -1).otherwise(F.least("block", "other")))
        .withColumn("high", F.when(alone, -1).otherwise(F.greatest("block", "other")))
        .select("node", "family", "text", "signature", "side", "of", "low", "high")
        .groupBy("of", "low", "high")
        .applyInArrow(_confirm(percent), "a long, b long")
    )


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group the documents whose word shingles overlap by at least ``percent`` of their union.

    ``docs`` has doc_id and text; words are runs of anything but ASCII white space, A-Z count
    as a-z. Returns one row per row of ``docs``: doc_id, text_key (xxhash64 of the text),
    n_shingles, component_id (smallest doc_id that a chain of links reaches, the own one
    included) and kept (whether the document is that one).

    Null or wordless texts have no shingles and link with nothing. Rows without doc_id link
    with nothing either and are kept, with a null component_id. Repeated rows count as copies
    that share their doc_id.
    """
    profile = F.arrow_udf(_profile, "n_shingles long, set_key long, signature binary")
    profiles = stage(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), profile("text").alias("profile")).select("doc_id", "text_key", "profile.*")
    )
    linkable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    classes = stage(
        profiles.where(linkable).groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first"), F.count("*").alias("copies"))
        .select("set_key", "first.*", "copies")
    )
    grouped = connected_components(_links(docs, classes.drop("copies"), percent), stage).withColumnRenamed("node", "set_key")
    members = stage(classes.select("set_key", "doc_id", "copies").join(grouped, "set_key"))
    lowest = stage(members.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("classes")))
    linked = join_groups(members, lowest, "component", "classes").select("set_key", "component_id", "copies")
    # Classes of one document that links with nothing need no join: it stands for itself.
    alone = classes.where("copies > 1").join(grouped, "set_key", "left_anti").select("set_key", F.col("doc_id").alias("component_id"), "copies")
    names = stage(linked.unionByName(alone))
    columns = ["doc_id", "text_key", "n_shingles", "component_id"]
    found = join_groups(profiles.where(linkable), names, "set_key", "copies").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    unlinked = profiles.where(~linkable).withColumn("component_id", F.col("doc_id"))
    return found.select(columns).unionByName(unlinked.select(columns)).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id; repeated rows count once."""
    groups = stage(near_duplicate_groups(docs).select(row_key("doc_id", "text_key").alias("row"), "kept"))
    dropped = groups.where(~F.col("kept")).select("row")
    repeated = stage(groups.where("kept").groupBy("row").count().where("count > 1").select("row"))
    if repeated.isEmpty():
        return without_rows(docs, dropped)
    key = unused_name(docs, "_key")
    once = docs.withColumn(key, row_key()).join(repeated.toDF(key), key, "left_semi").dropDuplicates([key]).drop(key)
    return without_rows(docs, dropped.unionByName(repeated)).unionByName(once)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate texts of ``documents``; see :func:`near_duplicate_groups`."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id", "kept")
