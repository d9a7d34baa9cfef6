"""The trie of conversation beginnings, with totals of every subtree.

A node stands for the first turns of one or more conversations. Its key is the
exclusive or of one 128-bit hash for each turn and its place, so the keys along a
conversation come from running sums, and equal beginnings meet by equal keys.

Depths are cut into bands of fixed height. A node passes its values only to the
ancestors inside its band. The roots of the bands form a smaller trie, which is
summed the same way, and their completed totals then go to the nodes of the band
above. A conversation of a million turns takes four such rounds, and no row
becomes more than a band's height of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cutover.llm.common import bound_batches
from cutover.operators.ranking import ranks
from cutover.sources.tables import materialize, read_table

#: Levels of a band.
BAND = 32
#: Groups that the children of one node are dealt to.
SALTS = 64
#: Conversation ids in a row are joined together within steps of this many.
ID_STEP = 100_000

WORD = r"[^\x20\x09-\x0D]+"
KEY = ["x", "y"]
_SUMS = ["leaves", "saved"]


def digest_turns(conversations: DataFrame) -> DataFrame:
    """Each turn of ``conversations`` (conv_id, turn, role, text) without its text.

    Returns conv_id, turn, two hashes ``a`` and ``b`` of role and text, and the
    number of ``words``. A null role or text counts as empty. Rows without a
    conv_id belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return conversations.where("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with their ``level`` in the conversation from 1, in the order of
    ``turn``, nulls first. Turns that tie follow each other by their hashes."""
    counted = turns.groupBy("conv_id", "turn", "a", "b", "words").agg(F.count("*").alias("many"))
    return ranks(counted, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")], "many", "level")


def _paths(steps: DataFrame, levels: int) -> list[DataFrame]:
    """The keys along each conversation, at every scale.

    ``steps`` has conv_id, level (up to ``levels``) and the hashes x and y of each
    step. Returns a stored table for the steps, then one for the bands' roots, one
    for the roots of bands of bands, and so on: conv_id, level, the key (x, y) of the
    node reached, and ``above``, the keys of the ancestors in its band from the top.
    """
    steps = steps.withColumn("band", F.floor((F.col("level") - 1) / BAND))
    uppers = []
    if levels > BAND:
        whole = steps.groupBy("conv_id", "band").agg(*[F.bit_xor(k).alias(k) for k in KEY], F.count("*").alias("many"))
        whole = whole.where(F.col("many") == BAND).select("conv_id", (F.col("band") + 1).alias("level"), *KEY)
        uppers = _paths(whole, levels // BAND)
        before = uppers[0].select("conv_id", F.col("level").alias("band"), F.col("x").alias("from_x"), F.col("y").alias("from_y"))
        steps = steps.join(before, ["conv_id", "band"], "left")
    else:
        steps = steps.withColumns({"from_x": F.lit(0), "from_y": F.lit(0)})
    inside = Window.partitionBy("conv_id", "band").orderBy("level")
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    start = {k: F.coalesce(f"from_{k}", F.lit(0)).cast("long") for k in KEY}
    keyed = steps.select(
        "conv_id", "band", "level", *[start[k].alias(f"from_{k}") for k in KEY],
        *[start[k].bitwiseXOR(F.bit_xor(k).over(so_far)).alias(k) for k in KEY],
    )
    earlier = F.collect_list(F.struct(*KEY)).over(inside.rowsBetween(Window.unboundedPreceding, -1))
    top = F.array(F.struct(F.col("from_x").alias("x"), F.col("from_y").alias("y")))
    path = keyed.select("conv_id", "level", *KEY, F.concat(top, earlier).alias("above"))
    return [materialize(path, "trie-path"), *uppers]


def _sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in _SUMS])


def _subtree_sums(nodes: DataFrame, uppers: list[DataFrame]) -> DataFrame:
    """The sums of ``nodes`` (key, level, above, leaves, saved) over whole subtrees.

    ``uppers`` has the key, level and ancestors of the bands' roots at each scale.
    """
    passed = nodes.select(F.posexplode("above").alias("place", "to"), *_SUMS).select("place", "to.*", *_SUMS)
    own = nodes.select(*KEY, *_SUMS)
    if not uppers:
        return _sums(own.unionByName(passed.drop("place")))
    # What lies below a band's root, first within its band, then all of it.
    below = _sums(passed.where("place = 0").drop("place"))
    root = nodes.where("level = 0").select(*KEY, "level", "above")
    roots = uppers[0].unionByName(root).join(below, KEY, "left").na.fill(0, _SUMS)
    below = materialize(_subtree_sums(roots, uppers[1:]), "trie-sums")
    up = nodes.where((F.col("level") > 0) & (F.col("level") % BAND == 0)).select(*KEY, F.slice("above", 2, BAND).alias("above"))
    up = up.join(below, KEY).select(F.explode("above").alias("to"), *_SUMS).select("to.*", *_SUMS)
    return _sums(own.unionByName(passed.where("place > 0").drop("place")).unionByName(below).unionByName(up))


def digest_ids(ends: DataFrame) -> DataFrame:
    """For each key of ``ends`` (x, y, conv_id) the SHA-256 of its ids in ascending
    order, joined by commas.

    Ids are first sorted and joined within fixed steps, which bounds each group;
    those texts then stream through the hash, so a key's ids are never held at once.
    """
    bound_batches(ends.sparkSession)
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    parts = ends.groupBy(*KEY, F.floor(F.col("conv_id") / ID_STEP).alias("part")).agg(F.array_join(ids, ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for *found, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if found == key:
                    state.update(b"," + ids.encode())
                    continue
                if key:
                    done.append((*key, state.hexdigest()))
                key, state = found, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), [*KEY, "ends_sha256"])
        if key:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*key, state.hexdigest())], [*KEY, "ends_sha256"])

    dealt = parts.repartition(*KEY).sortWithinPartitions(*KEY, "part").select(*KEY, "ids")
    return dealt.mapInArrow(digest, "x long, y long, ends_sha256 string")


def _salt(key: list[str]) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(SALTS)).cast("int")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` comes from ``digest_turns``; ``conversations`` may name, by conv_id,
    further conversations that have no turns. Without any conversation there are
    no rows. Returns for each node conv_id, its smallest member; depth (turns);
    parent_conv_id, the smallest member of its parent (null at the root); n_convs,
    its members; n_children; n_leaves, the childless nodes of its subtree;
    saved_tokens, the words of last turns that members share, summed over the
    subtree (all but one member save them); and ends_sha256, the SHA-256 of the ids
    of conversations that end here, ascending and joined by commas.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    numbered = materialize(number_turns(turns), "trie-turns")
    levels = numbered.agg(F.max("level")).first()[0] or 0
    hashes = [F.xxhash64(F.lit(1), "level", "a", "b").alias("x"), F.xxhash64(F.lit(2), "level", "b", "a").alias("y")]
    path, *uppers = _paths(numbered.select("conv_id", "level", *hashes), levels)

    # Every conversation starts at the root, whose key is zero.
    zero = F.lit(0).cast("long")
    starts = ids.where("conv_id IS NOT NULL").distinct().select(
        "conv_id", zero.alias("level"), zero.alias("x"), zero.alias("y"), F.array().cast("array<struct<x:bigint,y:bigint>>").alias("above")
    )
    visits = path.unionByName(starts)
    ends = materialize(
        visits.groupBy("conv_id").agg(F.max_by(F.struct(*KEY), "level").alias("end")).select("conv_id", "end.*"), "trie-ends"
    )
    words = numbered.select("conv_id", "level", "words")
    rows = visits.join(words, ["conv_id", "level"], "left").withColumn("ended", F.lit(0))
    rows = rows.unionByName(ends.select(*KEY, F.lit(1).alias("ended")), allowMissingColumns=True)
    nodes = rows.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.max("level").alias("level"), F.first("above", True).alias("above"),
        F.count("conv_id").alias("n_convs"), F.coalesce(F.max("words"), F.lit(0)).alias("words"), F.sum("ended").alias("ended"),
    )
    leaf = (F.col("ended") == F.col("n_convs")).cast("long")
    nodes = materialize(nodes.withColumns({"leaves": leaf, "saved": (F.col("n_convs") - 1) * F.col("words")}), "trie-nodes")

    # The uppers' rows repeat by conversation; their nodes don't.
    uppers = [u.groupBy(*KEY).agg(F.max("level").alias("level"), F.first("above").alias("above")) for u in uppers]
    sums = _subtree_sums(nodes.select(*KEY, "level", "above", *_SUMS), uppers)

    # A node may have any number of children: they are dealt to groups, and only
    # the groups that a node has children in get a copy of its conv_id.
    parent = F.element_at("above", -1)
    children = nodes.where("level > 0").select(*KEY, parent["x"].alias("parent_x"), parent["y"].alias("parent_y"), _salt(KEY).alias("salt"))
    bit = F.expr("shiftleft(1L, salt)")
    family = children.groupBy(F.col("parent_x").alias("x"), F.col("parent_y").alias("y")).agg(
        F.count("*").alias("n_children"), F.bit_or(bit).alias("groups")
    )
    nodes = nodes.drop("above", *_SUMS).join(sums, KEY).join(family, KEY, "left")
    nodes = materialize(nodes.join(digest_ids(ends), KEY, "left"), "trie-rows")
    groups = F.expr(f"filter(sequence(0, {SALTS - 1}), s -> (groups & shiftleft(1L, s)) != 0)")
    parents = nodes.where("groups IS NOT NULL").select(
        F.col("x").alias("parent_x"), F.col("y").alias("parent_y"), F.col("conv_id").alias("parent_conv_id"), F.explode(groups).alias("salt")
    )
    known = children.join(parents, ["parent_x", "parent_y", "salt"]).select(*KEY, "parent_conv_id")
    return nodes.join(known, KEY, "left").select(
        "conv_id",
        F.col("level").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all conversations of a folder of tables."""
    return prefix_trie(digest_turns(read_table(spark, folder, "conversations")))
