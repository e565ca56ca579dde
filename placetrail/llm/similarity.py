"""Exact similarity joins of large collections of sets, as connected classes.

Two sets are linked when their Jaccard similarity reaches a limit; every set gets the class of
all that links connect. No link between different sets is lost, and no class is ever expanded
into its pairs:

1. Equal sets become one. A sample of the items (the same one in every set) shows which sets
   share enough with any other to have a link at all; most sets end here.
2. Each set left over lists its rarest items. Linked sets have one of these in common.
3. Similar sets form groups around a central one, and groups with similar centres become one. Within a
   group, sets are compared by what tells them from the centre, so a large group of edited copies is
   not compared pair by pair.
4. Groups keep the union of their sets' items. A set is compared with another group only if they
   share a rare item and the union holds enough of the set's items; only then is the group opened.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetrail.llm.tables import small_side
from placetrail.session import keep

# Share of all items that the first filter looks at; it has to exceed the share that linked sets may differ in.
SAMPLE = 0.3
# Least similarity, in percent, of the centres of groups that are treated as one.
ALIKE = 33


def link_sets(docs: DataFrame, make_sets: Callable[[DataFrame], DataFrame], least_percent: int = 80) -> DataFrame:
    """Classes of linked sets: ``doc_id``, ``n_items`` and ``component_id``, the smallest id in the class.

    ``make_sets`` turns rows of ``docs`` into ``doc_id`` and ``items``, a sorted array of distinct
    64-bit hashes spread evenly over all values. It is applied to all documents once and to
    those still in question again, so it must give a document the same set each time.
    Sets link when 100 * shared items >= ``least_percent`` * items of both together. Null and
    empty sets are linked with nothing. One row per input row; a repeated id has a row for each.
    Sets are told apart by a 64-bit hash.
    """
    def keyed(some: DataFrame) -> DataFrame:
        items = F.coalesce("items", F.array().cast("array<bigint>"))
        return make_sets(some).select("doc_id", items.alias("items")).withColumns({"node": F.xxhash64("items"), "n": F.size("items")})

    rows = keep(keyed(docs).select("doc_id", "node", "n"))
    nodes = keep(rows.where("n > 0").groupBy("node", "n").agg(F.min("doc_id").alias("doc_id")))
    classes = _classes(_with_company(docs, keyed, nodes, least_percent), least_percent)
    names = nodes.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    first = names.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    named = names.join(first, "class").select("node", "component_id")
    # A group of copies can hold a third of all rows; nodes fit a broadcast or the join splits that key.
    return rows.join(small_side(keep(named), 24), "node", "left").select(
        "doc_id", F.col("n").cast("bigint").alias("n_items"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _with_company(docs: DataFrame, keyed: Callable[[DataFrame], DataFrame], nodes: DataFrame, least_percent: int) -> DataFrame:
    """One row (``node``, ``n``, ``items``) for each distinct set that may have a link.

    Of a set's n items, a linked set lacks at most (100 - limit) % of n. Sets with more sampled
    items that no other set has are left out.
    """
    def sets_of(wanted: DataFrame) -> DataFrame:
        wanted = small_side(wanted.select("doc_id", "node"), 24)
        return keyed(docs.join(wanted, "doc_id", "left_semi")).join(wanted, ["doc_id", "node"], "left_semi")

    highest = int(-(1 << 63) + SAMPLE * (1 << 64))
    sampled = sets_of(nodes).select("node", F.explode("items").alias("item")).where(F.col("item") < highest)
    # An item in one set only has that set as its smallest and its largest.
    alone = sampled.groupBy("item").agg(F.min("node").alias("node"), F.max("node").alias("other")).where("node = other")
    lonely = alone.groupBy("node").agg(F.count("*").alias("alone"))
    left_over = keep(nodes.join(lonely, "node", "left").where(
        F.coalesce("alone", F.lit(0)) * 100 <= F.col("n") * (100 - least_percent)).select("doc_id", "node"))
    return keep(sets_of(left_over).select("node", "n", "items").dropDuplicates(["node"]))


def _classes(sets: DataFrame, least_percent: int) -> DataFrame:
    """``node`` and ``class`` of every set that has a link."""
    rare = keep(_rarest_items(sets, least_percent))
    apart = keep(_differences(_merged(_homes(rare), rare, sets, least_percent), sets))
    near = apart.where(~_far(least_percent) & (F.col("node") != F.col("home"))).select("node", F.col("home").alias("other"))
    placed = small_side(apart.select("node", "home"), 24)
    rare, asked = _questions(rare.join(placed, "node"), apart, least_percent)
    across = _pairs_across(rare, sets.join(placed, "node"), apart, asked, least_percent)
    opened = keep(_pairs_inside(apart, least_percent).unionByName(across))
    return connected(near.unionByName(_linked(opened, sets, least_percent)))


def _rarest_items(sets: DataFrame, least_percent: int) -> DataFrame:
    """Each set's rarest items (``item``, ``node``, ``n``, ``central``): so many that linked sets share one.

    Sets sharing at least s of n items must meet within the first n - s + 1 in any common order;
    the order here is by how many sets have an item, so common passages come last. Items of one
    set only come first and need not be kept. ``central`` is the mean number of sets that share
    the set's items: among edited copies it is highest for the text they stem from.
    """
    items = sets.select("node", "n", F.explode("items").alias("item"))
    common = items.groupBy("item").agg(F.count("*").alias("sets")).where("sets > 1")
    listed = items.join(common, "item").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "item"))).alias("shared"), (F.sum("sets") / F.col("n")).alias("central"))
    needed = F.ceil(F.col("n") * least_percent / 100).cast("int")
    places = F.size("shared") - needed + 1
    return listed.where(places > 0).select("node", "n", "central", F.explode(F.slice("shared", 1, places)).alias("one")) \
        .select("one.item", "node", "n", "central")


def _sizes_allow(a: Column, b: Column, least_percent: int) -> Column:
    return (100 * a >= least_percent * b) & (100 * b >= least_percent * a)


def _homes(rare: DataFrame) -> DataFrame:
    """The group of each set (``node``, ``home``), named after the set in its centre.

    Every rare item names the most central set that has it, to which edited copies are closer
    than to each other; a set goes where most of its items point, and on from there until a set
    stays where it is. Each step leads to a more central set.
    """
    centres = rare.groupBy("item").agg(F.min_by("node", F.struct(-F.col("central"), "node")).alias("home"))
    votes = rare.join(centres, "item").groupBy("node", "home").agg(F.count("*").alias("votes"))
    homes = keep(votes.groupBy("node").agg(F.max_by("home", F.struct("votes", "home")).alias("home")))
    return _followed(homes, homes.where("node != home"))


def _merged(homes: DataFrame, rare: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """The groups after each has joined the largest one with a similar centre.

    Copies that are edited heavily have few rare items in common with their family, and begin as
    groups of their own. In one group with it they are compared by their differences only.
    """
    _, asked = _questions(rare.join(small_side(homes, 16), "node"), homes, least_percent)
    largest = asked.groupBy("home").agg(F.max_by("group", F.struct("others", "group")).alias("group"))
    return _followed(homes, _linked(keep(largest.select(F.col("home").alias("node"), F.col("group").alias("other"))), sets, ALIKE)
                     .withColumnRenamed("other", "home"))


def _followed(homes: DataFrame, onward: DataFrame) -> DataFrame:
    """``homes`` after each has moved to where its centre goes (``onward``), and on from there to the end.

    Steps lead to ever larger or more central groups, so they end; each turn of the loop doubles
    the length of all steps.
    """
    onward = keep(onward.select("node", "home"))
    while True:
        further = small_side(onward.select(F.col("node").alias("home"), F.col("home").alias("next")), 16)
        longer = keep(onward.join(further, "home", "left").select("node", F.coalesce("next", "home").alias("home"), F.isnotnull("next").alias("moved")))
        onward = longer.select("node", "home")
        if longer.where("moved").isEmpty():
            break
    further = small_side(onward.select(F.col("node").alias("home"), F.col("home").alias("next")), 16)
    return keep(homes.join(further, "home", "left").select("node", F.coalesce("next", "home").alias("home")))


def _differences(homes: DataFrame, sets: DataFrame) -> DataFrame:
    """What tells each set from its group's centre.

    ``differing`` lists the items that only the set has and then those that only the centre has,
    each in order. A set that shares less than half of its items with the centre is a group of
    its own. Only groups of several sets bring their items together.
    """
    placed = sets.join(small_side(homes, 24), "node")
    shared = small_side(homes.where("node != home").select("home").distinct(), 16)
    middle = placed.where("node = home").join(shared, "home", "left_semi") \
        .select("home", F.col("n").alias("home_n"), F.col("items").alias("middle"))
    both = placed.where("node != home").join(middle, "home").withColumn("added", F.array_except("items", "middle"))
    close = F.size("added") * 2 <= F.col("n")
    none = F.array().cast("array<bigint>")
    return both.select(
        "node", "n", F.when(close, F.col("home")).otherwise(F.col("node")).alias("home"),
        F.when(close, F.col("home_n")).otherwise(F.col("n")).alias("home_n"),
        F.when(close, F.concat("added", F.array_except("middle", "items"))).otherwise(none).alias("differing")) \
        .unionByName(placed.where("node = home").select("node", "n", "home", F.col("n").alias("home_n"), none.alias("differing")))


def _excess(least_percent: int) -> Column:
    """How far a set is from its centre: sets X and Y of one group are linked when
    2 * (100 + limit) * (differences that both share) >= excess of X + excess of Y."""
    return (100 + least_percent) * F.size("differing") - (100 - least_percent) * F.col("n")


def _far(least_percent: int) -> Column:
    """Whether a set has no link with its centre."""
    return _excess(least_percent) > (100 - least_percent) * F.col("home_n")


def _pairs_inside(apart: DataFrame, least_percent: int) -> DataFrame:
    """Pairs within groups that may be linked and are not linked through the centre.

    One of the two is far from the centre, so they can only be linked if they share much of what
    tells them from it. As in ``_rarest_items``, they then meet in the first few differences;
    single edits come first there, and copies edited in different ways never meet.
    """
    reach, step = (100 - least_percent) * F.col("home_n"), 2 * (100 + least_percent)
    size = F.size("differing")
    beside_far = size - F.ceil((_excess(least_percent) + reach + 1) / step).cast("int") + 1
    beside_any = size - F.ceil((_excess(least_percent) - reach) / step).cast("int") + 1
    listed = apart.withColumns({"far": _far(least_percent), "few": beside_far}) \
        .withColumn("most", F.when(F.col("far"), beside_any).otherwise(beside_far)).where("most > 0") \
        .select("home", "node", "far", "few", F.posexplode(F.slice("differing", 1, F.col("most"))).alias("place", "item")) \
        .withColumn("early", F.col("place") < F.col("few")).drop("few", "place")
    far = listed.where("far").select("home", "item", F.col("node").alias("other"), F.col("early").alias("other_early"))
    return listed.where("early").join(far, ["home", "item"]) \
        .where(~F.col("far") | (F.col("other_early") & (F.col("node") < F.col("other")))).select("node", "other").distinct()


def _questions(rare: DataFrame, homes: DataFrame, least_percent: int) -> tuple[DataFrame, DataFrame]:
    """The rare items with the size of each set's group, and the questions of sets to other groups.

    A set asks a group (``node``, ``home``, ``group``, its size ``others`` and ``only`` member, if it has
    one) that has one of its rare items. The sets of the smaller group ask the larger one, so a
    lone set beside a large group is one question and not one for each member.
    """
    sizes = keep(homes.groupBy("home").agg(F.count("*").alias("members")))
    rare = keep(rare.join(small_side(sizes, 24), "home"))
    groups = rare.groupBy("item", "home", "members").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.min("node").alias("only")) \
        .withColumnsRenamed({"home": "group", "members": "others"})
    asked = rare.join(groups, "item").where(
        (F.struct("members", "home") < F.struct("others", "group"))
        & (100 * F.col("n") >= least_percent * F.col("least")) & (100 * F.col("most") >= least_percent * F.col("n")))
    return rare, keep(asked.select("node", "home", "group", "others", F.when(F.col("others") == 1, F.col("only")).alias("only")).distinct())


def _pairs_across(rare: DataFrame, sets: DataFrame, apart: DataFrame, asked: DataFrame, least_percent: int) -> DataFrame:
    """Pairs of sets in different groups that a group's union of items lets through.

    The union is the centre's items and what tells the others from it, so a large group of copies
    doesn't list its common items for each. A group of one set is opened at once.
    """
    single = asked.where("others = 1").select("node", F.col("only").alias("other"))
    asked = asked.where("others > 1").select("node", "group")
    wanted = small_side(asked.select(F.col("group").alias("home")).distinct(), 16)
    union = sets.where("node = home").select("home", "items").unionByName(apart.select("home", F.col("differing").alias("items"))) \
        .join(wanted, "home", "left_semi").select(F.col("home").alias("group"), F.explode("items").alias("item")).distinct()
    queries = sets.select("node", "n", "items").join(small_side(asked, 24), "node").select("node", "n", "group", F.explode("items").alias("item"))
    fitting = keep(queries.join(union, ["group", "item"]).groupBy("node", "n", "group").count()
                   .where(F.col("count") * 100 >= F.col("n") * least_percent).select("node", "group"))
    members = rare.select("item", F.col("node").alias("other"), F.col("n").alias("other_n"), F.col("home").alias("group"))
    opened = rare.join(small_side(fitting, 24), "node").join(members, ["item", "group"]) \
        .where(_sizes_allow(F.col("n"), F.col("other_n"), least_percent)).select("node", "other").distinct()
    return single.unionByName(opened)


def _linked(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """The pairs (``node``, ``other``) whose sets really reach the limit."""
    asked = small_side(pairs.select("other").distinct(), 16)
    a = sets.select("node", F.col("n").alias("n_a"), F.col("items").alias("items_a")).join(small_side(pairs, 24), "node")
    b = sets.select(F.col("node").alias("other"), F.col("n").alias("n_b"), F.col("items").alias("items_b")).join(asked, "other", "left_semi")
    both = a.join(b, "other").where(_sizes_allow(F.col("n_a"), F.col("n_b"), least_percent))
    shared = F.size(F.array_intersect("items_a", "items_b"))
    return both.withColumn("shared", shared) \
        .where(F.col("shared") * 100 >= least_percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("node", "other")


def connected(links: DataFrame) -> DataFrame:
    """The class (its smallest node) of every node in links (``node``, ``other``).

    Every node takes the smallest class among its neighbours and then that class's own class, until
    nothing changes; a chain of any length needs about as many rounds as its length has digits.
    """
    both = keep(links.select("node", "other").union(links.select("other", "node")).distinct())
    classes = keep(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("class")))
    while True:
        near = both.join(classes.withColumnsRenamed({"node": "other", "class": "near"}), "other") \
            .groupBy("node").agg(F.min("near").alias("near"))
        lower = classes.join(near, "node").select("node", "class", F.least("class", "near").alias("lower"))
        # The class itself may have heard of a smaller one, from any of its members.
        heard = lower.groupBy(F.col("class").alias("old")).agg(F.min("lower").alias("heard"))
        hop = lower.join(heard, lower["class"] == heard["old"]).select(
            "node", F.col("class").alias("before"), F.least("lower", "heard").alias("class"))
        hop = keep(hop)
        classes = hop.select("node", "class")
        if hop.where("class != before").isEmpty():
            return classes
