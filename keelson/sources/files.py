"""Raw order files: scanning headed CSV uploads, crawling and schema evolution.

Uploads are headed CSV files under a landing folder, one per upload. Feeds
change: a later file may name more columns, fewer, or the same ones in another
order. So every value is found by its column's place in its own file's header.
An index holds the header of each file, and one scan of all files joins it,
however many headers there are. Nothing is inferred on the load path.

Fields may hold quoted commas, quotes and line breaks, so files are parsed in
multi-line mode: each file is read whole by one task and files spread over
the cluster. Each line keeps the path of its file relative to the folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.session import fresh_path, unique_name

# Header of the original order feed.
ORDER_FILE_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "price", "order_date", "note"]

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "recursiveFileLookup": "true",
    "enforceSchema": "true",  # columns are places; names come from the index of headers
}

INDEX_SCHEMA = "file_path string, size long, modified timestamp, header array<string>"


def _folder_prefix(folder: str) -> str:
    f = folder.rstrip("/")
    for scheme in ("file://", "file:"):
        if f.startswith(scheme):
            f = f[len(scheme):]
    return f + "/"


def source_path(folder: str, path: Column | None = None) -> Column:
    """The scanned file's path relative to ``folder``."""
    prefix = _folder_prefix(folder)
    path = F.col("_metadata.file_path") if path is None else path
    path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))  # Spark gives paths in URL form
    pos = F.locate(prefix, path)
    return F.when(pos > 0, F.substring(path, pos + len(prefix), F.length(path))).otherwise(path)


def file_headers(spark: SparkSession, folder: str | list[str], known: DataFrame | None = None) -> DataFrame:
    """Index of the CSV files under a folder or in a list: path, size, time of change and column names.

    Entries of ``known``, an earlier index, stay for files that are still there
    unchanged; only the other files are read. A file's header is its first line.
    Empty files have no entry.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    present = reader.format("binaryFile").load(folder).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("length").alias("size"), F.col("modificationTime").alias("modified"), "path")
    same = ["file_path", "size", "modified"]
    kept = None if known is None else known.join(present, same, "left_semi")
    new = present if kept is None else present.join(kept, same, "left_anti")
    paths = [r.path for r in new.select("path").collect()]  # as many as the scan itself has to list
    out = fresh_path(spark, "file-headers")
    if paths:
        lines = (reader.text(paths).where("_metadata.file_block_start = 0")
                 .select(F.col("_metadata.file_path").alias("file_path"), F.monotonically_increasing_id().alias("place"), "value"))
        first = lines.groupBy("file_path").agg(F.regexp_replace(F.min_by("value", "place"), "^\ufeff", "").alias("line"))
        width = first.agg(F.max(F.size(F.split("line", ",")))).first()[0] or 1
        names = F.from_csv("line", _places(width), {k: CSV_OPTIONS[k] for k in ("quote", "escape")})
        header = F.filter(F.array(*(names[f"_c{i}"] for i in range(width))), lambda n: n.isNotNull())
        found = new.join(first, "file_path").select(*same, header.alias("header"))
        (found if kept is None else kept.unionByName(found)).write.parquet(out)
    else:
        (spark.createDataFrame([], INDEX_SCHEMA) if kept is None else kept).write.parquet(out)
    return spark.read.schema(INDEX_SCHEMA).parquet(out)


def _places(width: int) -> str:
    return ", ".join(f"_c{i} STRING" for i in range(width))


def header_columns(headers: DataFrame) -> tuple[list[str], int]:
    """All column names, those of the earliest changed files first, and the width of the widest header."""
    seen = headers.groupBy("header").agg(F.min(F.struct("modified", "file_path")).alias("first")).orderBy("first").collect()
    return list(dict.fromkeys(name for r in seen for name in r.header)), max((len(r.header) for r in seen), default=1)


def _value(name: str, width: int) -> Column:
    """The field under a column's name in the row's own header; null where the header lacks it or the field is empty."""
    fields = F.array(*(F.col(f"_c{i}") for i in range(width)))
    value = F.get(fields, F.array_position("header", F.lit(name)).cast("int") - 1)
    return F.nullif(value, F.lit(""))


def read_raw_csv(spark: SparkSession, folder: str, columns: list[str] | None = None, paths: list[str] | None = None) -> DataFrame:
    """Scan every headed CSV file under ``folder``, or those in ``paths`` only, as text, with its source file.

    Files are read whatever their suffix. Values are found by column name, so
    headers may differ between files; a column that a file lacks is null for
    its lines. Empty fields read as null.
    """
    headers = file_headers(spark, paths or folder)
    width = header_columns(headers)[1]
    lines = (spark.read.options(**CSV_OPTIONS).schema(_places(width)).csv(paths or folder)
             .select("*", F.col("_metadata.file_path").alias("file_path")).join(headers.select("file_path", "header"), "file_path"))
    return lines.select(*(_value(c, width).alias(c) for c in columns or ORDER_FILE_COLUMNS),
                        source_path(folder, F.col("file_path")).alias("source_file"))


def register_raw(spark: SparkSession, folder: str, database: str, table: str) -> str:
    """Register the files under ``folder`` as a table of text columns, or bring its columns up to date.

    The table has all columns that any file names, and ``source_file``. It is a
    view that joins the scanned lines with the index of headers; each crawl
    writes a new index, then replaces the view in one step. Lines of files that
    no crawl has seen yet do not show. Returns the table's full name.
    """
    name, suffix = f"{database}.{table}", unique_name("crawl")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    earlier = spark.catalog.tableExists(name)
    known = None
    if earlier:
        known = spark.table(spark.sql(f"SHOW TBLPROPERTIES {name}('headers')").first()["value"])
    headers = file_headers(spark, folder, known)
    columns, width = header_columns(headers)
    files, lines = f"{name}_files_{suffix}", f"{name}_lines_{suffix}"
    spark.catalog.createTable(files, path=headers.inputFiles()[0].rsplit("/", 1)[0], source="parquet", schema=headers.schema)
    spark.catalog.createTable(lines, path=folder, source="csv", schema=T.StructType.fromDDL(_places(width)), **CSV_OPTIONS)
    places = ", ".join(f"_c{i}" for i in range(width))
    quoted = [c.replace("`", "``") for c in columns]
    texts = [c.replace("\\", "\\\\").replace("'", "\\'") for c in columns]
    prefix = _folder_prefix(folder).replace("\\", "\\\\").replace("'", "\\'")
    values = ", ".join(f"nullif(get(array({places}), CAST(array_position(header, '{t}') AS INT) - 1), '') AS `{c}`" for t, c in zip(texts, quoted))
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('headers' = '{files}') AS SELECT {values}, "
              f"substring(path, locate('{prefix}', path) + {len(_folder_prefix(folder))}) AS source_file "
              f"FROM (SELECT *, _metadata.file_path AS file_path, url_decode(replace(_metadata.file_path, '+', '%2B')) AS path FROM {lines}) l "
              f"JOIN {files} f ON l.file_path = f.file_path")
    return name


def infer_types(df: DataFrame) -> list[tuple[str, str]]:
    """The narrowest type that all texts of each column can be read as, from one pass over the data."""
    shapes = {"int": r"[+-]?[0-9]{1,9}", "bigint": r"[+-]?[0-9]{1,18}", "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
              "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "boolean": "(?i)true|false"}
    fits = df.agg(*(F.coalesce(F.bool_and(F.col(f"`{c}`").rlike(f"\\A(?:{shape})\\z")), F.lit(False)).alias(f"{i}_{t}")
                    for i, c in enumerate(df.columns) for t, shape in shapes.items())).first()
    return [(c, next((t for t in shapes if fits[f"{i}_{t}"]), "string")) for i, c in enumerate(df.columns)]


def crawl(spark: SparkSession, folder: str, database: str, table: str) -> DataFrame:
    """Register or update the raw table over ``folder`` and return its columns with inferred types.

    One row per column of the files: position, column_name, data_type. The
    registered table keeps every column as text. Inference reads all the data,
    so it belongs to the crawl, not the load.
    """
    types = infer_types(spark.table(register_raw(spark, folder, database, table)).drop("source_file"))
    return spark.createDataFrame([(i + 1, *t) for i, t in enumerate(types)], "position int, column_name string, data_type string")


_NUMERIC_RANK = {"tinyint": 1, "smallint": 2, "int": 3, "bigint": 4, "float": 5, "double": 6}


def _widen(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b:
        return a
    ra, rb = _NUMERIC_RANK.get(a.simpleString()), _NUMERIC_RANK.get(b.simpleString())
    if ra and rb:
        return a if ra >= rb else b
    return T.StringType()


def evolve(old: DataFrame, new: DataFrame, last: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Combine two versions of a feed by column name, never by position.

    Columns are the union in first-seen order (``last`` columns moved to the
    end); a column a feed lacks is null for its rows. Conflicting types widen
    to the larger numeric type, else to text.
    """
    old_types = {f.name: f.dataType for f in old.schema.fields}
    new_types = {f.name: f.dataType for f in new.schema.fields}
    names = [c for c in old.columns] + [c for c in new.columns if c not in old_types]
    names = [c for c in names if c not in last] + [c for c in last if c in names]
    target = {}
    for c in names:
        if c in old_types and c in new_types:
            target[c] = _widen(old_types[c], new_types[c])
        else:
            target[c] = old_types.get(c) or new_types[c]

    def align(df: DataFrame, types: dict) -> DataFrame:
        return df.select(*[(F.col(c) if c in types else F.lit(None)).cast(target[c]).alias(c) for c in names])

    return align(old, old_types).unionByName(align(new, new_types))


def deprecate_missing(inventory: DataFrame, present: DataFrame) -> DataFrame:
    """Compare the previous crawl inventory with the files present now.

    ``present`` holds (file_path, table_name). Files present and not listed
    are NEW, present and listed ACTIVE, listed and gone DEPRECATED; vanished
    files are kept, never dropped.
    """
    listed = inventory.select("file_path", F.col("table_name").alias("listed_table"),
                              F.lit(True).alias("in_inventory"))
    now = (present.groupBy("file_path").agg(F.min("table_name").alias("feed_table"))
           .withColumn("present", F.lit(True)))
    joined = listed.join(now, "file_path", "full_outer")
    in_inv = F.coalesce("in_inventory", F.lit(False))
    pres = F.coalesce("present", F.lit(False))
    status = F.when(pres & ~in_inv, "NEW").when(pres, "ACTIVE").otherwise("DEPRECATED")
    return joined.select("file_path", F.coalesce("listed_table", "feed_table").alias("table_name"),
                         in_inv.alias("in_inventory"), pres.alias("present"), status.alias("status"))
