"""petrolens: oil and gas field analytics on Spark DataFrames.

The package turns a wide-column export of yearly field records, the relational
field hierarchy and raw report text into segmented, queryable tables.  Every
operator is a function from DataFrames to DataFrames, so Catalyst plans the
whole job; the only driver-side state is small models such as k-means centres.

Layout:
  sources/    declared schemas, readers, writers and versioned table storage
  functions/  column expressions: number parsing, tokenising, byte order
  operators/  reusable operators: wide-column cells, k-means, text, search,
              paging, joins, table changes
  plans/      end-to-end jobs over a data folder (segmentations, reports, loads)
  streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.6.0"
