"""Customers registered more than once: record linkage by name, date of birth and e-mail.

Two names are compared only if they share a date of birth or an e-mail and a
part of the name: a name cut into three parts that becomes another one by two
edits at most keeps one part whole, moved by a few places at most.  These
parts, together with date or e-mail, are the keys of an equi-join, so neither
a common date nor a common name brings all its customers together.  Equal names
are one row in the comparison, however many customers bear them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.operators.components import connected_components
from vaultline.sources.run_tables import RunTables

#: Most edits between two names of one person, and parts of a name: one more than that.
EDITS = 2
PARTS = EDITS + 1


def comparable_name(name: Column) -> Column:
    """Lower-cased, with single spaces, ``Doe, Jane`` as ``jane doe``; NULL if nothing is left."""
    halves = F.split(name, ",")
    turned = F.when(F.size(halves) == 2, F.concat_ws(" ", halves[1], halves[0])).otherwise(name)
    text = F.trim(F.lower(F.regexp_replace(turned, r"(?U)\s+", " ")))
    return F.when(text != "", text)


def _part(size: Column, i: int) -> tuple[Column, Column]:
    """First place (from 1) and length of part i of a name of ``size`` characters; later parts get the rest."""
    short, longer = F.floor(size / PARTS), size % PARTS
    extra = F.greatest(F.lit(0), i - (PARTS - longer))
    return (i * short + extra + 1).cast("int"), (short + (F.lit(i) >= PARTS - longer).cast("int")).cast("int")


def _own_parts(name: Column) -> Column:
    """What another name must contain to be compared: (size, part, text) for each part."""
    size = F.length(name)
    return F.array(*[F.struct(size.alias("size"), F.lit(i).alias("part"), F.substring(name, *_part(size, i)).alias("text")) for i in range(PARTS)])


def _sought_parts(name: Column) -> Column:
    """The parts by which a name finds others, at most ``EDITS`` characters shorter.

    A part can have moved by as many places as edits lie before it, and by the
    difference in length less those behind it.
    """
    keys = []
    for shorter in range(EDITS + 1):
        size = F.length(name) - shorter
        for i in range(PARTS):
            start, length = _part(size, i)
            for move in range(max(-i, shorter - (EDITS - i)), min(i, shorter + (EDITS - i)) + 1):
                inside = (size >= 1) & (start + move >= 1) & (start + move + length - 1 <= F.length(name))
                keys.append(F.when(inside, F.struct(size.alias("size"), F.lit(i).alias("part"), F.substring(name, start + move, length).alias("text"))))
    return F.array_distinct(F.filter(F.array(*keys), lambda k: k.isNotNull()))


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of different names (shared, name) of one ``shared`` value, ``EDITS`` apart at most: shared, name, other, distance."""
    held = names.select("shared", F.col("name").alias("other"), F.explode(_own_parts(F.col("name"))).alias("key"))
    sought = names.select("shared", "name", F.explode(_sought_parts(F.col("name"))).alias("key"))
    near = F.levenshtein("name", "other", EDITS)
    pairs = sought.join(held, ["shared", "key"]).where((F.col("name") != F.col("other")) & (near >= 0))
    pairs = pairs.select("shared", "name", "other", near.alias("distance"))
    return pairs.union(pairs.select("shared", "other", "name", "distance")).distinct()


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customers linked to others by a similar name and a common date of birth or e-mail.

    ``customers`` has one cleaned row per customer_id.  Returns, for each
    customer with a link, the group it belongs to (group_id, the smallest id,
    and group_size) and the closest link: match_id, name_distance, same_dob,
    same_email.
    """
    tables = RunTables(customers.sparkSession, "duplicate-customers")
    people = customers.where("customer_id is not null").select("customer_id", comparable_name(F.col("full_name")).alias("name"), "dob", F.when(F.col("email") != "", F.col("email")).alias("email"))
    people = tables.store("people", people.where("name is not null"))
    shared = F.array(F.concat(F.lit("born "), F.col("dob").cast("string")), F.concat(F.lit("mail "), "email"))
    traits = tables.store("traits", people.select("customer_id", "name", F.explode(shared).alias("shared")).where("shared is not null"))

    # Of customers with one name and trait, the two smallest ids are enough to link all.
    first = traits.groupBy("shared", "name").agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last"))
    second = traits.join(first.where("first < last"), ["shared", "name"]).where("customer_id > first").groupBy("shared", "name").agg(F.min("customer_id").alias("second"))
    classes = tables.store("classes", first.drop("last").join(second, ["shared", "name"], "left"))
    near = similar_names(classes.select("shared", "name")).join(classes.select("shared", F.col("name").alias("other"), F.col("first").alias("match")), ["shared", "other"])
    near = tables.store("near", near.groupBy("shared", "name").agg(F.min(F.struct("distance", F.col("match").alias("id"))).alias("near"), F.collect_set("match").alias("matches")))

    same = F.struct(F.lit(0).alias("distance"), F.when(F.col("customer_id") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("id"))
    linked = traits.join(classes, ["shared", "name"]).join(near, ["shared", "name"], "left")
    best = linked.groupBy("customer_id").agg(F.min(F.when(F.col("second").isNotNull(), same).otherwise(F.col("near"))).alias("best")).where("best is not null")

    links = classes.join(near, ["shared", "name"]).select(F.col("first").alias("a"), F.explode("matches").alias("b"))
    links = links.union(linked.where("second is not null").select("customer_id", "first"))
    groups = tables.store("groups", connected_components(links, tables, "linked"))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    found = best.join(groups, F.col("customer_id") == F.col("node")).join(sizes, "component").join(people.select("customer_id", "dob", "email"), "customer_id")
    match = people.select(F.col("customer_id").alias("match_id"), F.col("dob").alias("_dob"), F.col("email").alias("_email"))
    return found.withColumn("match_id", F.col("best.id")).join(match, "match_id").select(
        "customer_id", F.col("component").alias("group_id"), "group_size", "match_id", F.col("best.distance").alias("name_distance"),
        F.coalesce(F.col("dob") == F.col("_dob"), F.lit(False)).alias("same_dob"), F.coalesce(F.col("email") == F.col("_email"), F.lit(False)).alias("same_email"),
    )
