"""corpusmill: Spark jobs that turn raw text corpora into training-ready datasets.

Packages:
  functions  Column -> Column text rules and fixed patterns
  operators  DataFrame -> DataFrame gates, dedup, language, layout, BPE, reports
  sources    declared input schemas, JSONL scans and output sinks
  plans      end-to-end jobs and one job per report over a folder of tables
  streaming  incremental ingest and dedup with Structured Streaming
"""

__version__ = "0.1.0"
