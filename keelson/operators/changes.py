"""Applying task changes to a keyed snapshot, and reading the snapshot.

Parquet has no row-level updates, so a batch of changes is applied as one
grouped pass over the snapshot and the change log, keyed by
``(user_id, task_id)``. Changes are partial (an update sets only the fields
it names), so "last row wins" is wrong. Instead every row *supplies* some
fields at its position in the order: the snapshot row and a create supply
all fields, a delete supplies all fields as missing, an update supplies only
its named fields plus ``updated_at``. Each output field is the value from its
latest supplier, and a key survives unless its latest change is a delete.
This equals applying the changes one at a time in ``seq`` order, however the
log is split into batches, and needs a single shuffle with map-side partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.ranking import balanced_row_number
from keelson.session import fresh_path

KEY = ["user_id", "task_id"]
TASK_COLUMNS = ["user_id", "task_id", "description", "completed", "created_at", "updated_at"]

# Order position of snapshot rows: before every change in the log.
SNAPSHOT_ORDER = -(2 ** 63)

def change_log(classified: DataFrame, operations: tuple[str, ...] = ("create", "update", "delete")) -> DataFrame:
    """Accepted changes in the common change-row shape.

    A create's task ID is its request ID; it sets every field. An update
    sets the fields its body supplied. A delete removes the key.
    """
    ops = classified.where(F.col("operation").isin(*operations))
    is_create = F.col("operation") == "create"
    is_update = F.col("operation") == "update"
    return ops.select(
        "user_id",
        F.when(is_create, F.col("request_id")).otherwise(F.col("task_id")).alias("task_id"),
        F.col("seq").alias("ord"),
        F.col("operation").alias("kind"),
        F.when(is_create | is_update, F.col("description")).alias("description"),
        (is_create | (is_update & F.col("description").isNotNull()) | ~is_update).alias("has_description"),
        F.when(is_create, F.lit(False)).when(is_update, F.col("completed")).alias("completed"),
        (is_create | (is_update & F.col("completed").isNotNull()) | ~is_update).alias("has_completed"),
        F.when(is_create, F.col("ts")).alias("created_at"),
        F.col("ts").alias("updated_at"),  # of a delete, too, though only to tell its age
        F.col("ts").alias("changed_at"),
    )


def snapshot_rows(tasks: DataFrame) -> DataFrame:
    """Snapshot rows in the change-row shape, ordered before every change."""
    return tasks.select(
        "user_id", "task_id", F.lit(SNAPSHOT_ORDER).cast("long").alias("ord"), F.lit("base").alias("kind"),
        "description", F.lit(True).alias("has_description"), "completed", F.lit(True).alias("has_completed"),
        "created_at", "updated_at", F.col("updated_at").alias("changed_at"))


def field_versions(rows: DataFrame) -> DataFrame:
    """Change rows as per-field versions ``(ord, value)``, null where a row does not supply the field."""
    resets = F.col("kind").isin("base", "create", "delete")

    def version(value: str, supplies) -> F.Column:
        return F.when(supplies, F.struct(F.col("ord"), F.col(value).alias("v")))

    return rows.select(
        *KEY,
        version("description", F.col("has_description")).alias("description_v"),
        version("completed", F.col("has_completed")).alias("completed_v"),
        version("created_at", resets).alias("created_at_v"),
        version("updated_at", F.lit(True)).alias("updated_at_v"),
        version("kind", F.lit(True)).alias("kind_v"),
    )


VERSION_COLUMNS = ["description_v", "completed_v", "created_at_v", "updated_at_v", "kind_v"]


def fold_versions(versions: DataFrame) -> DataFrame:
    """Keep each key's latest version of every field.

    ``max`` over ``(ord, value)`` is associative, commutative and idempotent,
    so folded states can be folded again with later (or late, or repeated)
    changes and give the same result as one pass over everything.
    """
    return versions.groupBy(*KEY).agg(*[F.max(c).alias(c) for c in VERSION_COLUMNS])


def merge_states(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Fold a folded delta into a folded state: full outer join on the key, latest version per field.

    The same result as folding the union, but when ``state`` is bucketed by
    the key only the delta is shuffled to meet it.
    """
    joined = state.alias("s").join(delta.alias("d"), KEY, "full_outer")
    return joined.select(*KEY, *[F.greatest(F.col(f"s.{c}"), F.col(f"d.{c}")).alias(c) for c in VERSION_COLUMNS])


def current_rows(folded: DataFrame) -> DataFrame:
    """The snapshot rows of a folded state: keys whose latest change is not a delete."""
    return (folded.where(F.col("kind_v.v") != "delete")
            .select(*KEY, F.col("description_v.v").alias("description"), F.col("completed_v.v").alias("completed"),
                    F.col("created_at_v.v").alias("created_at"), F.col("updated_at_v.v").alias("updated_at")))


def apply_changes(tasks: DataFrame | None, changes: DataFrame) -> DataFrame:
    """The snapshot after applying the change rows in ``ord`` order."""
    rows = changes if tasks is None else snapshot_rows(tasks).unionByName(changes)
    return current_rows(fold_versions(field_versions(rows)))


def task_versions(tasks: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Every version each task has had: one row per snapshot row, create or update, with the time it held.

    A version has the last value that any change so far supplied for each
    field; snapshot rows, creates and deletes supply all fields, so each begins
    the fold anew. A delete makes no version but ends the one before it. A
    change repeated in the log (same key and order) counts once.

    Changes are cut into slices by key and order, so that a key with very many
    changes is folded by many tasks. Only keys that cross from one slice into
    the next, at most one for each cut, need what the earlier slices came to.
    """
    rows = (changes if tasks is None else snapshot_rows(tasks).unionByName(changes)).dropDuplicates([*KEY, "ord"])
    spark = rows.sparkSession
    supplied = {"description": F.col("has_description"), "completed": F.col("has_completed"),
                "created_at": F.col("kind").isin("base", "create", "delete")}
    path = fresh_path(spark, "task-changes")
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Written once: a second evaluation could cut the slices elsewhere.
    rows.repartitionByRange(n, *KEY, "ord").select(
        *KEY, "ord", "kind", "changed_at", F.spark_partition_id().alias("slice"), (F.col("kind") != "delete").cast("int").alias("makes"),
        *(F.when(supplies, F.struct(F.col("ord"), F.col(c).alias("v"))).alias(c) for c, supplies in supplied.items())).write.parquet(path)
    rows = spark.read.parquet(path)

    here = Window.partitionBy("slice", *KEY).orderBy("ord")
    so_far = here.rowsBetween(Window.unboundedPreceding, 0)
    folded = rows.select("slice", *KEY, "ord", "kind", "changed_at", F.sum("makes").over(so_far).alias("made"),
                         F.lead("changed_at").over(here).alias("next"), *(F.last(c, True).over(so_far).alias(c) for c in supplied))
    slices = Window.partitionBy(*KEY).orderBy("slice")
    earlier = slices.rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy("slice", *KEY).agg(F.sum("makes").alias("makes"), F.min(F.struct("ord", "changed_at")).alias("first"),
                                           *(F.max(c).alias(c) for c in supplied))
    carried = (ends.select(F.col("slice").alias("slice_"), *(F.col(k).alias(f"{k}_") for k in KEY), F.count("*").over(Window.partitionBy(*KEY)).alias("slices"),
                           F.sum("makes").over(earlier).alias("made_"), F.lead("first.changed_at").over(slices).alias("next_"),
                           *(F.last(c, True).over(earlier).alias(f"{c}_") for c in supplied)).where("slices > 1"))
    same = (F.col("slice") == F.col("slice_")) & F.col("user_id").eqNullSafe(F.col("user_id_")) & F.col("task_id").eqNullSafe(F.col("task_id_"))
    return folded.join(carried, same, "left").where("kind != 'delete'").select(
        *KEY, (F.col("made") + F.coalesce("made_", F.lit(0))).cast("int").alias("version"),
        F.when(F.col("kind") != "base", F.col("ord")).alias("seq"), *(F.coalesce(c, f"{c}_")["v"].alias(c) for c in supplied),
        F.col("changed_at").alias("valid_from"), F.coalesce("next", "next_").alias("valid_to"))


def versions_at(versions: DataFrame, moment: F.Column) -> DataFrame:
    """The task table as it was at a moment: the versions that held then."""
    held = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return versions.where(held).select(*KEY, "description", "completed", "created_at", F.col("valid_from").alias("updated_at"))


def insert_tasks(tasks: DataFrame, classified: DataFrame) -> DataFrame:
    """Apply accepted creates: new keys are added, an existing key is replaced whole."""
    return apply_changes(tasks, change_log(classified, ("create",)))


def patch_tasks(tasks: DataFrame, classified: DataFrame) -> DataFrame:
    """Apply accepted partial updates; an update on a missing key creates it."""
    return apply_changes(tasks, change_log(classified, ("update",)))


def delete_tasks(tasks: DataFrame, classified: DataFrame) -> DataFrame:
    """Remove rows whose full key an accepted delete names; missing keys are ignored."""
    deletes = change_log(classified, ("delete",)).select(*KEY).distinct()
    return tasks.join(deletes, KEY, "left_anti")


def tasks_for(tasks: DataFrame, users: DataFrame) -> DataFrame:
    """Rows owned by any of the given users (exact match)."""
    return tasks.join(users.select("user_id").where(F.col("user_id").isNotNull()).distinct(), "user_id", "left_semi")


def list_tasks(tasks: DataFrame) -> DataFrame:
    """Each user's tasks, newest first, missing creation times last, then by task ID.

    Positions come from a balanced row number, so a user owning a large
    share of all tasks is numbered by many tasks in parallel.
    """
    order = [F.col("created_at").desc_nulls_last(), F.col("task_id").asc_nulls_last()]
    ranked = balanced_row_number(tasks.select("user_id", "task_id", "description", "completed", "created_at"),
                                 "user_id", order)
    return ranked.select("user_id", "position", "task_id", "description", "completed", "created_at")


# White space of any kind: ASCII spaces and controls that count as space,
# Unicode space separators, line and paragraph separators, NEL and BOM.
_EDGE_SPACE = r"^[\s\x{1C}-\x{1F}\x{85}\p{Z}\x{FEFF}]+|[\s\x{1C}-\x{1F}\x{85}\p{Z}\x{FEFF}]+$"


def clean_edits(classified: DataFrame, tasks: DataFrame) -> DataFrame:
    """Real description edits: not equal to the current text, trimmed, not blank.

    The comparison with the current text happens before trimming.
    """
    edits = classified.where((F.col("operation") == "update") & F.col("description").isNotNull())
    current = tasks.select(*KEY, F.col("description").alias("current")).dropDuplicates(KEY)
    joined = edits.join(current, KEY, "left")
    changed = joined.where(~F.coalesce(F.col("description") == F.col("current"), F.lit(False)))
    trimmed = changed.select("seq", *KEY, F.regexp_replace("description", _EDGE_SPACE, "").alias("description"))
    return trimmed.where(F.col("description") != "")


def user_summary(tasks: DataFrame) -> DataFrame:
    """Per user: tasks held, done, and open (not done or unknown)."""
    done = F.coalesce(F.col("completed"), F.lit(False))
    return tasks.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count(F.when(done, 1)).alias("done"),
        F.count(F.when(~done, 1)).alias("open"),
    )
