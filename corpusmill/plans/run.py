"""A whole run: ingest every configured source, then export them, with one mixture plan.

The ingest job writes each source's accepted corpus as a new JSONL snapshot.
The export job reads the curated-lines table of earlier snapshots together
with the snapshot just written, so each source's newest file is the one the
run produced, and lays out every source's shards in one plan.  The mixture
plan is joined to the manifest of all sources.

``main`` is the command-line entry: it validates a JSON run configuration
before any data is read, runs the job and prints the run report.
"""

from __future__ import annotations

import argparse
import json
import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.config import DEFAULT_EXPORT, DEFAULT_SOURCES, ExportSpec, SourceSpec, validate_sources
from corpusmill.plans import export as ex
from corpusmill.plans import ingest as ig
from corpusmill.session import new_work_dir
from corpusmill.sources import sinks
from corpusmill.sources.tables import read_table

REPORT_SCHEMA = (
    "source string, accepted_rows bigint, output_mib double, snapshot string, train_rows bigint, "
    "merges bigint, total_tokens bigint, total_records bigint, shards bigint"
)


def fresh_lines(spark: SparkSession, corpus_dir: str, run_id: str, first_line_id: int) -> DataFrame:
    """Lines of the JSONL snapshot just written, shaped like the curated-lines table.

    Each (source, run) folder is one logical snapshot file named
    ``{source}_{run_id}.jsonl``; line ids continue after the existing ones,
    offset by the record id, so they are stable across recomputation.
    """
    raw = spark.read.text(os.path.join(corpus_dir, "*", f"run_id={run_id}"))
    ds = F.regexp_extract(F.col("_metadata.file_path"), "/dataset=([^/]+)/", 1)
    rid = F.get_json_object(F.col("value"), "$.record_id").cast("bigint")
    return raw.select(
        (F.lit(first_line_id) + rid).alias("line_id"),
        F.concat(ds, F.lit(f"_{run_id}.jsonl")).alias("file_name"),
        F.col("value").alias("line"),
        F.current_timestamp().alias("written_at"),
    )


def run_all(spark: SparkSession, tables_dir: str, out_dir: str, sources=DEFAULT_SOURCES, spec: ExportSpec = DEFAULT_EXPORT,
            store: str | None = None) -> DataFrame:
    """Ingest then export every source; returns one report row per source.

    Runs that share a ``store`` folder use each other's tokenizers for unchanged sources.
    """
    sources = validate_sources(sources)
    inputs = ig.gate_inputs(spark, tables_dir)
    ingest = ig.run_curation(spark, ig.raw_docs(spark, tables_dir), sources, inputs, os.path.join(out_dir, "ingest"))
    old = read_table(spark, tables_dir, "export_lines")
    next_id = old.agg(F.max("line_id")).first()[0]
    next_id = 0 if next_id is None else int(next_id) + 1
    new = fresh_lines(spark, ingest["corpus"], ingest["run_id"], next_id)
    lines = old.unionByName(new)
    exported = ex.run_export(spark, lines, read_table(spark, tables_dir, "mix_schedule"), os.path.join(out_dir, "export"), spec, sources, store)

    names = tuple(s.name for s in sources)
    accepted = spark.createDataFrame(
        [(r["dataset"], int(r["accepted_rows"]), float(r["output_mib"])) for r in ingest["summary"]],
        "source string, accepted_rows bigint, output_mib double",
    )
    latest = ex.jsonl.latest_files(lines, names, require_all=False).withColumnRenamed("file_name", "snapshot")
    train = exported["rows"].groupBy("source").agg(F.count_if(F.col("split") == "train").alias("train_rows"))
    merges = exported["merges"].groupBy("source").agg(F.count(F.lit(1)).alias("merges"))
    summary = spark.createDataFrame(
        [(r["source"], r["total_tokens"], r["total_records"], r["shards"]) for r in exported["summary"]],
        "source string, total_tokens bigint, total_records bigint, shards bigint",
    )
    base = spark.createDataFrame([(n,) for n in names], "source string")
    report = (
        base.join(accepted, "source", "left").join(latest, "source", "left").join(train, "source", "left")
        .join(merges, "source", "left").join(summary, "source", "left")
    )
    report_dir = os.path.join(out_dir, "report")
    report.select(*[c.split()[0] for c in REPORT_SCHEMA.split(", ")]).coalesce(1).write.mode("overwrite").json(report_dir)
    return spark.read.schema(REPORT_SCHEMA).json(report_dir)


def multi_source_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole run over the four standard sources."""
    return run_all(spark, tables_dir, new_work_dir(spark, "run"))


# ---------------------------------------------------------------- command line

def parse_config(doc: dict) -> tuple[str, tuple[SourceSpec, ...], ExportSpec]:
    """Validate a run configuration: ``tables`` (folder) and ``sources`` (list of source settings).

    Unknown keys, missing source names and bad values fail before any data is read.
    """
    if not isinstance(doc, dict):
        raise ValueError("the run configuration must be a JSON object")
    unknown = set(doc) - {"tables", "sources", "export"}
    if unknown:
        raise ValueError(f"unknown configuration keys: {sorted(unknown)}")
    tables = doc.get("tables")
    if not isinstance(tables, str) or not tables:
        raise ValueError("'tables' must name the folder of input tables")
    entries = doc.get("sources")
    if not isinstance(entries, list) or not entries:
        raise ValueError("'sources' must be a non-empty list")
    fields = set(SourceSpec.__dataclass_fields__)
    defaults = {s.name: s for s in DEFAULT_SOURCES}
    sources = []
    for e in entries:
        if isinstance(e, str):
            e = {"name": e}
        if not isinstance(e, dict) or "name" not in e:
            raise ValueError(f"bad source entry {e!r}")
        bad = set(e) - fields
        if bad:
            raise ValueError(f"source {e['name']!r}: unknown settings {sorted(bad)}")
        base = defaults.get(e["name"])
        if base is None and "domain" not in e:
            raise ValueError(f"source {e['name']!r} is not a standard source and names no domain")
        settings = {k: (tuple(v) if isinstance(v, list) else v) for k, v in e.items()}
        sources.append(SourceSpec(**{**(base.__dict__ if base else {}), **settings}))
    export = doc.get("export") or {}
    efields = set(ExportSpec.__dataclass_fields__)
    if set(export) - efields:
        raise ValueError(f"unknown export settings {sorted(set(export) - efields)}")
    spec = ExportSpec(**{k: (tuple(tuple(x) for x in v) if k == "buckets" else v) for k, v in export.items()})
    return tables, validate_sources(sources), spec


def main(argv=None, spark: SparkSession | None = None) -> DataFrame:
    """``python -m corpusmill.plans.run --config run.json [--out DIR]``: validate, run, print the report."""
    ap = argparse.ArgumentParser(prog="corpusmill", description="Curate and export text corpora with Spark.")
    ap.add_argument("--config", required=True, help="JSON run configuration")
    ap.add_argument("--out", default=None, help="output folder (default: a new folder under spark.checkpoint.dir)")
    ap.add_argument("--tokenizers", default=None, help="folder of saved tokenizers, shared by runs (default: one per run)")
    standalone = spark is None
    args = ap.parse_args(argv)
    if spark is None:
        spark = SparkSession.builder.appName("corpusmill").getOrCreate()
    tables, sources, spec = parse_config(json.loads(sinks.read_text_file(spark, args.config)))
    out = args.out or new_work_dir(spark, "run")
    report = run_all(spark, tables, out, sources, spec, args.tokenizers)
    if standalone:
        # The report has one row per configured source.
        for row in report.orderBy("source").collect():
            print(json.dumps(row.asDict(), sort_keys=True))
    return report


def entry_point_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the command-line entry with a configuration naming the four standard sources."""
    work = new_work_dir(spark, "cli")
    config = os.path.join(work, "run.json")
    sinks.write_text_file(spark, config, json.dumps({"tables": tables_dir, "sources": [s.name for s in DEFAULT_SOURCES]}))
    return main(["--config", config, "--out", os.path.join(work, "out")], spark)


if __name__ == "__main__":
    main(sys.argv[1:])
