"""The order in which stored code can be deployed: what an object uses comes before the object."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.operators.assess import CODE_KEY, table_load_order
from shipshape.session import shared_dir

# Comments, literals, quoted names and plain names; what stands inside one of them starts no other.
PIECES = r"""(?s)--[^\n]*|/\*.*?(?:\*/|\z)|'[^']*(?:'|\z)|"[^"]*"|[\p{L}\p{Nd}_$#]+"""


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once, in the session's checkpoint folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{shared_dir(df.sparkSession)}/checkpoints")
    return df.checkpoint()


def names_used(sources: DataFrame) -> DataFrame:
    """(id, database_name, used): the upper-case names in each object's text, apart from its own."""
    pieces = F.regexp_extract_all("source_text", F.lit(PIECES), F.lit(0))
    names = F.transform(F.filter(pieces, lambda p: ~p.rlike(r"^(--|/\*|')")), lambda p: F.upper(F.translate(p, '"', "")))
    return sources.select("id", "database_name", F.upper("name").alias("own"), F.explode(F.array_distinct(names)).alias("used")).where("used <> own").drop("own")


def on_cycles(edges: DataFrame) -> DataFrame:
    """``edges`` (user, used) without those that lead out of or into the cycles; one layer goes in every round."""
    edges, before = written(edges), -1
    while (count := edges.count()) not in (0, before):
        before = count
        edges = written(edges.join(edges.select(F.col("user").alias("used")).distinct(), "used", "left_semi")
                        .join(edges.select(F.col("used").alias("user")).distinct(), "user", "left_semi").select("user", "used"))
    return edges


def colours(edges: DataFrame) -> DataFrame:
    """(id, colour): the highest id from which each object can be reached, its own included."""
    found = written(edges.selectExpr("explode(array(user, used)) AS id").distinct().withColumn("colour", F.col("id")))
    while True:
        passed = edges.join(found.withColumnRenamed("id", "user"), "user").selectExpr("used AS id", "colour")
        new = written(found.withColumn("old", F.col("colour")).unionByName(passed, allowMissingColumns=True)
                      .groupBy("id").agg(F.max("colour").alias("colour"), F.max("old").alias("old")))
        found = new.drop("old")
        if new.where("colour <> old").isEmpty():
            return found


def cycle_groups(edges: DataFrame) -> DataFrame:
    """(id, group) of the objects that use each other, directly or through others.

    All objects that the highest id reaches get its colour; those of them that also reach it are its group. What is
    left of a colour is searched again, so every step is a join that grows with the edges.
    """
    groups = edges.selectExpr("user AS id", "user AS group").limit(0)
    while not (edges := on_cycles(edges)).isEmpty():
        colour = colours(edges)
        inner = written(edges.join(colour.selectExpr("id AS user", "colour"), "user").join(colour.selectExpr("id AS used", "colour AS other"), "used")
                        .where("colour = other").select("user", "used", "colour"))
        group, count = written(colour.where("id = colour")), 0
        while (now := group.count()) > count:
            count = now
            users = inner.join(group.select(F.col("id").alias("used")), "used").selectExpr("user AS id", "colour")
            group = written(group.unionByName(users).distinct())
        groups = written(groups.union(group))
        done = group.select("id")
        edges = inner.join(done.withColumnRenamed("id", "user"), "user", "left_anti").join(done.withColumnRenamed("id", "used"), "used", "left_anti").select("user", "used")
    return groups


def code_load_order(sources: DataFrame, objects: DataFrame) -> DataFrame:
    """Load level, cycle and used tables of every object in ``sources`` (CODE_KEY, source_text).

    An object uses every other object of its database whose name stands in its text outside comments and literals,
    whatever the case and owner. Level 0 uses nothing; objects on a cycle share one level.
    """
    sources = sources.withColumn("id", F.xxhash64(*CODE_KEY))
    code = written(sources.select(*CODE_KEY, "id"))
    names = written(names_used(sources))
    edges = written(names.join(code.select("database_name", F.upper("name").alias("used"), F.col("id").alias("used_id")), ["database_name", "used"])
                    .selectExpr("id AS user", "used_id AS used").distinct())
    grouped = written(code.join(cycle_groups(edges), "id", "left").withColumn("group", F.coalesce("group", "id")))

    # Groups are ordered as tables are by their foreign keys.
    member = grouped.select("id", "database_name", F.col("group").cast("string").alias("name"))
    between = (edges.join(member.selectExpr("id AS user", "database_name", "name AS table_name"), "user")
               .join(member.selectExpr("id AS used", "name AS referenced_table"), "used"))
    nodes = member.selectExpr("'source' AS side", "database_name", "'' AS owner", "name AS object_name", "'TABLE' AS object_type", "CAST(NULL AS BIGINT) AS num_rows").distinct()
    levels = table_load_order(nodes, between.selectExpr("database_name", "table_name", "referenced_table", "'R' AS constraint_type", "'ENABLED' AS status").distinct())

    # Each group's names are listed once; a name stays for its own object only if another member has it, too.
    names_in = (grouped.join(edges.selectExpr("explode(array(user, used)) AS id").distinct(), "id", "left_semi").groupBy("group", "name").agg(F.count("*").alias("n"))
                .groupBy("group").agg(F.sort_array(F.collect_list(F.struct("name", "n"))).alias("members")))
    tables = objects.where("side = 'source'").select("database_name", "object_name", F.upper("object_name").alias("used")).distinct()
    touched = names.join(tables, ["database_name", "used"]).groupBy("id").agg(F.sort_array(F.collect_set("object_name")).alias("used_tables"))
    level = levels.selectExpr("CAST(table_name AS BIGINT) AS group", "load_level")
    none = "CAST(array() AS ARRAY<STRING>)"
    return (grouped.join(level, "group").join(names_in, "group", "left").join(touched, "id", "left")
            .selectExpr(*CODE_KEY, "load_level", f"coalesce(filter(members, m -> m.name <> name OR m.n > 1).name, {none}) AS cycle_with", f"coalesce(used_tables, {none}) AS used_tables"))
