"""carescope: regional hospital cost, community vulnerability and care quality analytics on Spark.

The library rolls tables of different grain (hospital x condition cost rows, census-tract
vulnerability measures, facility star ratings) up to a shared region key with exactly rounded
weighted means, then ranks, bands and compares the regions.  Everything is expressed with the
DataFrame API so Catalyst plans it and the same code runs on a laptop or a cluster.

Layout:
  sources/    declared schemas, readers and writers
  functions/  column expressions: exact rounded ratios, bands, cleaning rules
  operators/  reusable DataFrame operators: current-row resolution, rollups, ranks, statistics
  plans/      the analyses, findings, load jobs and reports built from the operators
  streaming/  Structured Streaming jobs for releases that arrive over time
  jobs        one entry point per analysis taking (spark, folder)
"""

__version__ = "0.1.0"
