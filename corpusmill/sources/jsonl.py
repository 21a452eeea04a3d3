"""Reading curated JSONL lines: tolerant and strict scans, snapshot selection and inventory.

Lines arrive as a table ``(line_id, file_name, line, written_at)``, one row per
line of a curated file (``spark.read.text`` plus ``_metadata.file_path`` gives
the same shape for files on disk).  Parsing uses Spark's variant type, so a
number in ``text`` is seen as a number rather than coerced to a string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.functions.patterns import BLANKS

SOURCE_NAMES = ("med_abstracts", "web_crawl", "code_repos", "encyclopedia")

# Start of the error raised by the strict scan on a malformed line.
MALFORMED = "malformed JSON line"


# Strings as long as Spark can hold; the parser's own limit is about 20 million characters.
LONG_STRINGS = {"maxStringLen": str(2**31 - 1)}


def trimmed(col: str = "line") -> Column:
    """The line without leading and trailing Unicode whitespace."""
    return F.btrim(F.col(col), F.lit(BLANKS))


def _wrapped(opening: str, closing: str) -> Column:
    return F.from_json(F.concat(F.lit(opening), F.col("_t"), F.lit(closing)), "variant", LONG_STRINGS)


def parsed_objects(lines: DataFrame) -> DataFrame:
    """Non-blank lines with ``_v``, their JSON object; null unless the line is one complete object and nothing else.

    The parser stops at the end of the first value, so a line is read as the
    only item of an array.  A line that itself closes that array and opens
    another is found out by reading it as a member of an object too.  Of a
    repeated member the last value counts.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    p = lines.withColumn("_t", trimmed()).where("_t != ''").withColumn("_items", _wrapped("[", "]"))
    closes = F.col("_t").rlike(r"\]\s*\[") & _wrapped('{"line":', "}").isNull()
    p = p.withColumn("_v", F.when((F.size(F.expr("try_variant_get(_items, '$', 'array<variant>')")) == 1) & ~closes, F.expr("variant_get(_items, '$[0]')")))
    return p.withColumn("_v", F.when(F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.col("_v")))


def _member_type(member: str, v: str = "_v") -> Column:
    return F.expr(f"schema_of_variant(variant_get({v}, '$.{member}'))")


def scan_tolerant(lines: DataFrame) -> DataFrame:
    """Keep lines holding a JSON object whose ``text`` is a string; skip everything else silently."""
    # Variants sort their keys, so objects are cut out of the line, which keeps the order they were written in.
    meta = F.expr("to_json(variant_get(_v, '$.meta'))")
    written = F.when(_member_type("meta").startswith("OBJECT"), F.get_json_object("_t", "$.meta"))
    return parsed_objects(lines).where(_member_type("text") == "STRING").select(
        "line_id",
        "file_name",
        F.expr("variant_get(_v, '$.text', 'string')").alias("text"),
        F.coalesce(written, meta).alias("meta_json"),
    )


def _strict_columns() -> list[Column]:
    kind = _member_type("text")
    text = (
        F.when(kind.isNull() | (kind == "VOID"), F.lit(""))
        .when(kind == "STRING", F.expr("variant_get(_v, '$.text', 'string')"))
        .otherwise(F.expr("to_json(variant_get(_v, '$.text'))"))
    )
    return [text.alias("text"), F.coalesce(_member_type("meta").startswith("OBJECT"), F.lit(False)).alias("has_meta")]


def scan_strict(lines: DataFrame) -> DataFrame:
    """Read data files strictly: the job fails on the first line that is not a JSON object.

    Blank lines are skipped.  Absent or null ``text`` becomes ''; a non-string
    value becomes its JSON text.  ``has_meta`` is true when ``meta`` is an object.
    """
    p = parsed_objects(lines.where(F.col("file_name").endswith(".jsonl")))
    message = F.concat(F.lit(MALFORMED + " "), F.col("line_id").cast("string"), F.lit(" in "), F.col("file_name"))
    checked = F.when(F.col("_v").isNull(), F.raise_error(message)).otherwise(F.lit(True))
    return p.withColumn("_checked", checked).where(F.col("_checked")).select("line_id", "file_name", *_strict_columns())


def scan_strict_by_file(lines: DataFrame) -> DataFrame:
    """Read each data file as ``scan_strict`` would read it alone, without one bad file stopping the others.

    A file with a malformed line gives one row, ``failed``, for the first such
    line; every other file gives all its rows.
    """
    p = parsed_objects(lines.where(F.col("file_name").endswith(".jsonl")))
    # One row per malformed file, from an aggregate with a map-side step.
    broken = p.where("_v IS NULL").groupBy("file_name").agg(F.min("line_id").alias("line_id"))
    whole = p.join(broken.select("file_name"), "file_name", "left_anti").select("line_id", "file_name", F.lit(False).alias("failed"), *_strict_columns())
    failed = broken.select("line_id", "file_name", F.lit(True).alias("failed"), F.lit(None).cast("string").alias("text"), F.lit(None).cast("boolean").alias("has_meta"))
    return whole.union(failed)


def source_of(file_col: str = "file_name", sources=SOURCE_NAMES) -> Column:
    """The source whose name followed by '_' starts the file name (longest name wins), else null."""
    expr = F.lit(None).cast("string")
    for s in sorted(sources, key=len):
        expr = F.when(F.col(file_col).startswith(s + "_"), F.lit(s)).otherwise(expr)
    return expr


def is_progress_file(file_col: str = "file_name") -> Column:
    """Files whose name without extension ends in '_progress'."""
    stem = F.regexp_replace(F.col(file_col), "\\.[^.]*$", "")
    return stem.endswith("_progress")


def file_table(lines: DataFrame, sources=SOURCE_NAMES) -> DataFrame:
    """One row per file: source, last write time, and whether it is each source's latest snapshot.

    The table has one row per file, so ranking it is cheap; the newest file of
    a source wins and equal times go to the greatest name.
    """
    files = lines.groupBy("file_name").agg(F.max("written_at").alias("last_written"))
    files = files.withColumn("source", source_of("file_name", sources))
    cand = F.col("source").isNotNull() & ~is_progress_file()
    files = files.withColumn("_cand", cand)
    # Candidates rank first, so a progress file written last never hides the snapshot.
    w = Window.partitionBy("source").orderBy(F.col("_cand").desc(), F.col("last_written").desc(), F.col("file_name").desc())
    ranked = files.withColumn("_rank", F.row_number().over(w))
    return ranked.withColumn("is_latest", F.coalesce(F.col("_cand") & (F.col("_rank") == 1), F.lit(False))).drop("_rank", "_cand")


def latest_files(lines: DataFrame, sources=SOURCE_NAMES, require_all: bool = True) -> DataFrame:
    """(source, file_name) of each source's latest snapshot; a source with none is an error."""
    latest = file_table(lines, sources).where("is_latest").select("source", "file_name")
    if require_all:
        found = {r.source for r in latest.select("source").collect()}
        missing = sorted(set(sources) - found)
        if missing:
            raise FileNotFoundError(f"no curated snapshot for source(s): {', '.join(missing)}")
    return latest


def scan_latest_snapshot(lines: DataFrame, sources=SOURCE_NAMES) -> DataFrame:
    """Lines of each source's newest file only, unchanged."""
    latest = latest_files(lines, sources)
    # One row per source: a bounded broadcast.
    return lines.join(F.broadcast(latest), "file_name", "inner").select("source", "file_name", "line_id", "line")


def snapshot_inventory(lines: DataFrame, sources=SOURCE_NAMES) -> DataFrame:
    """Per file: lines, blank, usable (tolerant scan), malformed, last write and latest flag."""
    usable = scan_tolerant(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("usable"))
    counts = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(trimmed() == "").alias("blank")
    )
    files = file_table(lines, sources)
    out = counts.join(usable, "file_name", "left").join(files, "file_name", "inner")
    out = out.withColumn("usable", F.coalesce(F.col("usable"), F.lit(0)).cast("bigint"))
    return out.select(
        "file_name", "source", F.col("lines").cast("bigint"), F.col("blank").cast("bigint"), "usable",
        (F.col("lines") - F.col("blank") - F.col("usable")).cast("bigint").alias("malformed"), "last_written", "is_latest",
    )


def lines_from_files(spark, path: str) -> DataFrame:
    """Lines of JSONL files on disk in the same shape as a lines table."""
    df = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("written_at"),
    )
    return df.withColumn("line_id", F.monotonically_increasing_id())
